-- Nulls, empties, zeros and distinct values of every raw movie field.
WITH u AS (SELECT unnest(results) AS m FROM movie_pages)
SELECT 'adult' AS field, count(*) AS n_values, count(*) - count(m.adult) AS n_null, 0 AS n_empty, 0 AS n_zero, count(DISTINCT m.adult) AS n_distinct FROM u
UNION ALL
SELECT 'backdrop_path' AS field, count(*) AS n_values, count(*) - count(m.backdrop_path) AS n_null, count(*) FILTER (WHERE m.backdrop_path = '') AS n_empty, 0 AS n_zero, count(DISTINCT m.backdrop_path) AS n_distinct FROM u
UNION ALL
SELECT 'genre_ids' AS field, count(*) AS n_values, count(*) - count(m.genre_ids) AS n_null, count(*) FILTER (WHERE len(m.genre_ids) = 0) AS n_empty, 0 AS n_zero, count(DISTINCT m.genre_ids) AS n_distinct FROM u
UNION ALL
SELECT 'id' AS field, count(*) AS n_values, count(*) - count(m.id) AS n_null, 0 AS n_empty, count(*) FILTER (WHERE m.id = 0) AS n_zero, count(DISTINCT m.id) AS n_distinct FROM u
UNION ALL
SELECT 'original_language' AS field, count(*) AS n_values, count(*) - count(m.original_language) AS n_null, count(*) FILTER (WHERE m.original_language = '') AS n_empty, 0 AS n_zero, count(DISTINCT m.original_language) AS n_distinct FROM u
UNION ALL
SELECT 'original_title' AS field, count(*) AS n_values, count(*) - count(m.original_title) AS n_null, count(*) FILTER (WHERE m.original_title = '') AS n_empty, 0 AS n_zero, count(DISTINCT m.original_title) AS n_distinct FROM u
UNION ALL
SELECT 'overview' AS field, count(*) AS n_values, count(*) - count(m.overview) AS n_null, count(*) FILTER (WHERE m.overview = '') AS n_empty, 0 AS n_zero, count(DISTINCT m.overview) AS n_distinct FROM u
UNION ALL
SELECT 'popularity' AS field, count(*) AS n_values, count(*) - count(m.popularity) AS n_null, 0 AS n_empty, count(*) FILTER (WHERE m.popularity = 0) AS n_zero, count(DISTINCT m.popularity) AS n_distinct FROM u
UNION ALL
SELECT 'poster_path' AS field, count(*) AS n_values, count(*) - count(m.poster_path) AS n_null, count(*) FILTER (WHERE m.poster_path = '') AS n_empty, 0 AS n_zero, count(DISTINCT m.poster_path) AS n_distinct FROM u
UNION ALL
SELECT 'release_date' AS field, count(*) AS n_values, count(*) - count(m.release_date) AS n_null, count(*) FILTER (WHERE m.release_date = '') AS n_empty, 0 AS n_zero, count(DISTINCT m.release_date) AS n_distinct FROM u
UNION ALL
SELECT 'title' AS field, count(*) AS n_values, count(*) - count(m.title) AS n_null, count(*) FILTER (WHERE m.title = '') AS n_empty, 0 AS n_zero, count(DISTINCT m.title) AS n_distinct FROM u
UNION ALL
SELECT 'video' AS field, count(*) AS n_values, count(*) - count(m.video) AS n_null, 0 AS n_empty, 0 AS n_zero, count(DISTINCT m.video) AS n_distinct FROM u
UNION ALL
SELECT 'vote_average' AS field, count(*) AS n_values, count(*) - count(m.vote_average) AS n_null, 0 AS n_empty, count(*) FILTER (WHERE m.vote_average = 0) AS n_zero, count(DISTINCT m.vote_average) AS n_distinct FROM u
UNION ALL
SELECT 'vote_count' AS field, count(*) AS n_values, count(*) - count(m.vote_count) AS n_null, 0 AS n_empty, count(*) FILTER (WHERE m.vote_count = 0) AS n_zero, count(DISTINCT m.vote_count) AS n_distinct FROM u
