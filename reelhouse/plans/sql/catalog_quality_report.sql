-- Per stored day, rows lacking each field, null apart from empty.
SELECT snapshot_date, count(*) AS rows,
       count(*) FILTER (WHERE title IS NULL) AS null_title, count(*) FILTER (WHERE title = '') AS empty_title,
       count(*) FILTER (WHERE image IS NULL) AS null_image, count(*) FILTER (WHERE image = '') AS empty_image,
       count(*) FILTER (WHERE overview IS NULL) AS null_overview, count(*) FILTER (WHERE overview = '') AS empty_overview,
       count(*) FILTER (WHERE genres IS NULL) AS null_genres, count(*) FILTER (WHERE len(genres) = 0) AS empty_genres,
       count(*) FILTER (WHERE popularity IS NULL) AS null_popularity
FROM catalog_history GROUP BY snapshot_date
