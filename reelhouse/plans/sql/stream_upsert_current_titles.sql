-- The current-title table after every page has streamed in: the record of its latest listed day and its listing span.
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
l AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY snapshot_date DESC) AS rn FROM dr),
a AS (SELECT id, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
             CAST(count(DISTINCT snapshot_date) AS INTEGER) AS days_seen FROM dr GROUP BY id)
SELECT l.id, title, release_date, overview, popularity, vote_average, vote_count, image, language, genres,
       first_seen, last_seen, days_seen
FROM l JOIN a USING (id) WHERE rn = 1
