-- Stored rows per catalog day beside what the day's captures held.
WITH c AS (
  SELECT snapshot_date, vote_average IS NOT NULL OR vote_count IS NOT NULL OR language IS NOT NULL AS m,
         vote_average_tv IS NOT NULL OR vote_count_tv IS NOT NULL OR original_language IS NOT NULL AS e
  FROM catalog_history
),
d AS (SELECT snapshot_date, count(*) FILTER (m AND NOT e) AS movie_rows, count(*) FILTER (e AND NOT m) AS episode_rows,
             count(*) FILTER (m = e) AS unclear_rows FROM c GROUP BY 1),
good AS (
  SELECT *, row_number() OVER (PARTITION BY snapshot_date, source, request ORDER BY fetched_at DESC, capture_id DESC) AS rn
  FROM capture_log WHERE status = 200 AND items IS NOT NULL
),
g AS (SELECT snapshot_date, sum(items) FILTER (source = 'now_playing') AS movies, sum(items) FILTER (source = 'schedule') AS episodes
      FROM good WHERE rn = 1 GROUP BY 1),
failed AS (
  SELECT snapshot_date, count(*) AS n FROM (
    SELECT DISTINCT snapshot_date, source, request FROM capture_log
    EXCEPT SELECT snapshot_date, source, request FROM good)
  GROUP BY 1
)
SELECT d.*, coalesce(movies, 0)::BIGINT, coalesce(episodes, 0)::BIGINT, coalesce(n, 0) AS failed_requests,
       coalesce(n, 0) > 0 OR movies IS NULL OR episodes IS NULL OR movies + episodes > movie_rows + episode_rows + unclear_rows AS partial
FROM d LEFT JOIN g USING (snapshot_date) LEFT JOIN failed USING (snapshot_date)
