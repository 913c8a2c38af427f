-- Movies listed on the previous captured day but not on the day.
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
days AS (
  SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev_day
  FROM (SELECT DISTINCT snapshot_date FROM movie_pages)
)
SELECT d.snapshot_date, p.id, p.title AS last_title
FROM dr p JOIN days d ON p.snapshot_date = d.prev_day
WHERE NOT EXISTS (SELECT 1 FROM dr c WHERE c.snapshot_date = d.snapshot_date AND c.id = p.id)
