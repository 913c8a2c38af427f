-- Missing, empty and length of overviews per source and day.
WITH sm AS (
  SELECT page_key, CAST(position AS INTEGER) AS position, snapshot_date,
         CASE WHEN m.title IS NULL OR m.title = '' THEN m.original_title ELSE m.title END AS title,
         m.release_date AS release_date, m.overview AS overview,
         CASE WHEN m.popularity <> 0 THEN m.popularity END AS popularity,
         CASE WHEN m.vote_average <> 0 THEN m.vote_average END AS vote_average,
         CASE WHEN m.vote_count <> 0 THEN m.vote_count END AS vote_count,
         CASE WHEN m.poster_path <> '' THEN 'https://image.tmdb.org/t/p/original' || m.poster_path END AS image,
         m.original_language AS language, m.genre_ids AS genres,
         CASE WHEN m.id <> 0 THEN m.id END AS id
  FROM (SELECT page_key, snapshot_date, unnest(results) AS m, generate_subscripts(results, 1) AS position
        FROM movie_pages)
),
se AS (
  SELECT snapshot_date, "show".name AS title, airdate AS release_date,
         CASE WHEN summary IS NULL OR summary = '' THEN "show".summary ELSE summary END AS overview,
         CASE WHEN "show".rating.average <> 0 THEN "show".rating.average
              WHEN "show".weight <> 0 THEN CAST("show".weight AS DOUBLE) END AS popularity,
         id
  FROM episode_entries
),
u AS (
  SELECT 'now_playing' AS source, snapshot_date, overview FROM sm
  UNION ALL
  SELECT 'schedule', snapshot_date, overview FROM se
)
SELECT source, snapshot_date, count(*) AS n_records,
       count(*) FILTER (WHERE overview IS NULL) AS n_null, count(*) FILTER (WHERE overview = '') AS n_empty,
       avg(length(overview)) FILTER (WHERE overview <> '') AS avg_chars,
       CAST(max(length(overview)) FILTER (WHERE overview <> '') AS INTEGER) AS max_chars
FROM u GROUP BY 1, 2
