-- Ids used by a movie and an episode on the same day.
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
m AS (SELECT snapshot_date, id, count(*) AS movie_rows FROM sm WHERE id IS NOT NULL GROUP BY 1, 2),
e AS (SELECT snapshot_date, id, count(*) AS episode_rows FROM episode_entries WHERE id IS NOT NULL GROUP BY 1, 2)
SELECT snapshot_date, id, movie_rows, episode_rows FROM m JOIN e USING (snapshot_date, id)
