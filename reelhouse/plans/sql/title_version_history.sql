-- Versions of each movie's descriptive attributes with validity ranges.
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
dr AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id, snapshot_date
                                 ORDER BY popularity DESC NULLS LAST, page_key, position) AS rn
    FROM sm WHERE id IS NOT NULL)
  WHERE rn = 1
),
x AS (
  SELECT *, CASE WHEN lag(snapshot_date) OVER w IS NULL THEN 1 WHEN title IS NOT DISTINCT FROM lag(title) OVER w AND release_date IS NOT DISTINCT FROM lag(release_date) OVER w AND overview IS NOT DISTINCT FROM lag(overview) OVER w AND image IS NOT DISTINCT FROM lag(image) OVER w AND language IS NOT DISTINCT FROM lag(language) OVER w AND genres IS NOT DISTINCT FROM lag(genres) OVER w THEN 0 ELSE 1 END AS opens
  FROM dr WINDOW w AS (PARTITION BY id ORDER BY snapshot_date)
),
v AS (
  SELECT *, CAST(sum(opens) OVER (PARTITION BY id ORDER BY snapshot_date ROWS UNBOUNDED PRECEDING) AS INTEGER) AS version
  FROM x
)
SELECT id, version, snapshot_date AS valid_from,
       lead(snapshot_date) OVER (PARTITION BY id ORDER BY version) AS valid_to,
       lead(snapshot_date) OVER (PARTITION BY id ORDER BY version) IS NULL AS is_current,
       title, release_date, overview, image, language, genres
FROM v WHERE opens = 1
