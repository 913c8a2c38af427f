-- How long each movie stays on the now-playing list and when it peaked.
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
s AS (SELECT * FROM sm WHERE id IS NOT NULL),
a AS (SELECT id, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
             CAST(count(DISTINCT snapshot_date) AS INTEGER) AS days_listed, max(popularity) AS peak_popularity
      FROM s GROUP BY id)
SELECT id, first_seen, last_seen, days_listed,
       CAST(floor(date_diff('day', first_seen, last_seen) / 7) + 1 AS INTEGER) AS span_weeks, peak_popularity,
       (SELECT min(s.snapshot_date) FROM s WHERE s.id = a.id AND s.popularity = a.peak_popularity) AS peak_day
FROM a
