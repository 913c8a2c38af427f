-- One current search document per movie and per show.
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
             CAST(count(DISTINCT snapshot_date) AS INTEGER) AS days_seen FROM dr GROUP BY id),
movies AS (
  SELECT l.id, title, release_date, overview, popularity, image, language, genres, last_seen FROM l JOIN a USING (id) WHERE rn = 1
),
names AS (
  SELECT id, list(trim(g.name) ORDER BY place) AS names
  FROM (SELECT id, unnest(genres) AS genre_id, generate_subscripts(genres, 1) AS place FROM movies) JOIN genre_list g USING (genre_id)
  GROUP BY id
),
shows AS (
  SELECT "show" AS s, snapshot_date, row_number() OVER (PARTITION BY "show".id
           ORDER BY snapshot_date DESC, "show".updated DESC NULLS LAST, id DESC,
                    "show".weight DESC NULLS LAST, "show".rating.average DESC NULLS LAST) AS rn
  FROM episode_entries WHERE "show".id IS NOT NULL
),
documents AS (
  SELECT 'movie:' || id AS doc_id, 'movie' AS kind, id, title, release_date, overview, popularity, image, language,
         CASE WHEN genres IS NOT NULL THEN coalesce(names, []) END AS genres, last_seen AS last_listed
  FROM movies LEFT JOIN names USING (id)
  UNION ALL
  SELECT 'show:' || s.id, 'show', s.id, s.name, s.premiered, s.summary,
         CASE WHEN s.rating.average <> 0 THEN s.rating.average WHEN s.weight <> 0 THEN CAST(s.weight AS DOUBLE) END,
         CASE WHEN s.image IS NULL THEN NULL
              WHEN s.image.original IS NULL OR s.image.original = '' THEN s.image.medium ELSE s.image.original END,
         s.language, s.genres, snapshot_date
  FROM shows WHERE rn = 1
)
SELECT * FROM documents
