-- Rows and distinct ids per stored day and genre value.
WITH g AS (
  SELECT snapshot_date, id, unnest(list_distinct(genres)) AS genre FROM catalog_history
)
SELECT snapshot_date, genre, count(*) AS n_rows, count(DISTINCT id) AS n_ids
FROM g WHERE genre IS NOT NULL GROUP BY snapshot_date, genre
