-- The latest accepted capture per feed, day and request, as one line.
WITH a AS (
  SELECT *, row_number() OVER (PARTITION BY source, snapshot_date, request ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM feed_responses WHERE (status = 200 AND body IS NOT NULL AND NOT regexp_full_match(body, '\s*')
         AND CASE WHEN json_valid(body) THEN json_type(body) IN ('OBJECT', 'ARRAY') ELSE false END)
)
SELECT source, snapshot_date, request, response_id, fetched_at, regexp_replace(body, '[\r\n]', '', 'g') AS payload
FROM a WHERE rn = 1
