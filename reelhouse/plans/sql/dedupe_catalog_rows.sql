-- Distinct stored catalog rows with their number of copies.
SELECT title, release_date, overview, popularity, image, genres, id, vote_average, vote_count, language, vote_average_tv, vote_count_tv, original_language, snapshot_date, count(*) AS copies
FROM catalog_history GROUP BY ALL
