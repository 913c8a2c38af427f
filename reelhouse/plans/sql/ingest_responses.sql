-- Every capture accepted or rejected with the first reason that applies.
SELECT response_id, source, snapshot_date, request, fetched_at,
       reason IS NULL AS accepted, reason
FROM (
  SELECT *,
         CASE WHEN status IS NULL THEN 'no_status'
              WHEN status <> 200 THEN 'bad_status'
              WHEN body IS NULL OR regexp_full_match(body, '\s*') THEN 'empty_body'
              WHEN NOT (CASE WHEN json_valid(body) THEN json_type(body) IN ('OBJECT', 'ARRAY') ELSE false END) THEN 'bad_json'
         END AS reason
  FROM feed_responses)
