-- Schedule entries per day by how their air date relates to the snapshot.
WITH c AS (
  SELECT snapshot_date, airdate,
         CASE WHEN (regexp_full_match(airdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND strftime(try_strptime(airdate, '%Y-%m-%d'), '%Y-%m-%d') = airdate) THEN CAST(try_strptime(airdate, '%Y-%m-%d') AS DATE) END AS d
  FROM episode_entries
),
s AS (
  SELECT snapshot_date,
         CASE WHEN airdate IS NULL OR airdate = '' THEN 'missing'
              WHEN d IS NULL THEN 'invalid'
              WHEN d < snapshot_date THEN 'late'
              WHEN d = snapshot_date THEN 'on_time'
              ELSE 'ahead' END AS airdate_status,
         date_diff('day', d, snapshot_date) AS lag
  FROM c
)
SELECT snapshot_date, airdate_status, count(*) AS n_rows,
       CAST(max(CASE WHEN airdate_status = 'late' THEN lag END) AS INTEGER) AS max_lag_days
FROM s GROUP BY 1, 2
