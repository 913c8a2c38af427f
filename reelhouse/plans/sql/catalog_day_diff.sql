-- Whole catalog rows added or removed from 2025-12-28 to 2026-01-04.
WITH c AS (
  SELECT title, release_date, overview, popularity, image, genres, id, vote_average, vote_count, language, vote_average_tv, vote_count_tv, original_language,
         count(*) FILTER (WHERE snapshot_date = DATE '2025-12-28') AS a,
         count(*) FILTER (WHERE snapshot_date = DATE '2026-01-04') AS b
  FROM catalog_history WHERE snapshot_date IN (DATE '2025-12-28', DATE '2026-01-04')
  GROUP BY ALL
)
SELECT CASE WHEN b > a THEN 'added' ELSE 'removed' END AS change, abs(b - a) AS copies, title, release_date, overview, popularity, image, genres, id, vote_average, vote_count, language, vote_average_tv, vote_count_tv, original_language
FROM c WHERE a <> b
