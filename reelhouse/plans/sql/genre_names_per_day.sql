-- Genre entries and distinct ids per stored day and genre name, ids resolved to names.
WITH g AS (
  SELECT snapshot_date, id, unnest(list_distinct(genres)) AS genre FROM catalog_history
)
SELECT g.snapshot_date, coalesce(l.name, g.genre) AS genre_name, count(*) AS n_entries, count(DISTINCT g.id) AS n_ids
FROM g LEFT JOIN genre_list l ON l.genre_id = TRY_CAST(g.genre AS BIGINT)
WHERE g.genre IS NOT NULL
GROUP BY 1, 2
