-- Captures per feed and UTC arrival day: all, accepted, and those more than a day late.
WITH c AS (
  SELECT source,
         CAST(floor(epoch(fetched_at) / 86400) AS BIGINT) AS arrival_day,
         (status = 200 AND body IS NOT NULL AND NOT regexp_full_match(body, '\s*')
          AND CASE WHEN json_valid(body) THEN json_type(body) IN ('OBJECT', 'ARRAY') ELSE false END) AS acc,
         date_diff('day', DATE '1970-01-01', snapshot_date) AS snap_day
  FROM feed_responses
)
SELECT source,
       make_timestamptz(CAST(arrival_day * 86400 * 1000000 AS BIGINT)) AS window_start,
       make_timestamptz(CAST((arrival_day + 1) * 86400 * 1000000 AS BIGINT)) AS window_end,
       count(*) AS n_captures, count(*) FILTER (WHERE acc) AS n_accepted,
       count(*) FILTER (WHERE snap_day < arrival_day - 1) AS n_backfill
FROM c GROUP BY source, arrival_day
