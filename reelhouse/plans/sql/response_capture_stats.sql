-- The capture log summarized per feed and snapshot day.
WITH c AS (
  SELECT source, snapshot_date, request, (status = 200 AND body IS NOT NULL AND NOT regexp_full_match(body, '\s*')
         AND CASE WHEN json_valid(body) THEN json_type(body) IN ('OBJECT', 'ARRAY') ELSE false END) AS acc,
         epoch(fetched_at) >= epoch(CAST(snapshot_date AS TIMESTAMP)) + 86400 AS late,
         coalesce(strlen(body), 0) AS bytes
  FROM feed_responses
),
r AS (SELECT source, snapshot_date, request, count(*) AS n, count(*) FILTER (WHERE acc) AS acc,
             count(*) FILTER (WHERE late) AS late, sum(bytes) AS bytes FROM c GROUP BY 1, 2, 3)
SELECT source, snapshot_date, sum(n) AS n_captures, count(*) AS n_requests, sum(acc) AS n_accepted,
       sum(n) - sum(acc) AS n_rejected, count(*) FILTER (WHERE n > 1) AS n_retried, sum(late) AS n_late,
       sum(bytes) AS body_bytes
FROM r GROUP BY 1, 2
