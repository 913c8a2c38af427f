-- Day records with missing details taken from the latest earlier record of the movie that had them.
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
f AS (
  SELECT id, snapshot_date, popularity, vote_average, vote_count,
         title, last_value(CASE WHEN title <> '' THEN title END IGNORE NULLS)
           OVER (PARTITION BY id ORDER BY snapshot_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS known_title,
         title <> '' AS has_title,
         release_date, last_value(CASE WHEN release_date <> '' THEN release_date END IGNORE NULLS)
           OVER (PARTITION BY id ORDER BY snapshot_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS known_release_date,
         release_date <> '' AS has_release_date,
         overview, last_value(CASE WHEN overview <> '' THEN overview END IGNORE NULLS)
           OVER (PARTITION BY id ORDER BY snapshot_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS known_overview,
         overview <> '' AS has_overview,
         image, last_value(CASE WHEN image <> '' THEN image END IGNORE NULLS)
           OVER (PARTITION BY id ORDER BY snapshot_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS known_image,
         image <> '' AS has_image,
         language, last_value(CASE WHEN language <> '' THEN language END IGNORE NULLS)
           OVER (PARTITION BY id ORDER BY snapshot_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS known_language,
         language <> '' AS has_language,
         genres, last_value(CASE WHEN len(genres) > 0 THEN genres END IGNORE NULLS)
           OVER (PARTITION BY id ORDER BY snapshot_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS known_genres,
         len(genres) > 0 AS has_genres
  FROM dr
)
SELECT id, snapshot_date,
       CASE WHEN has_title THEN title ELSE coalesce(known_title, title) END AS title,
       CASE WHEN has_release_date THEN release_date ELSE coalesce(known_release_date, release_date) END AS release_date,
       CASE WHEN has_overview THEN overview ELSE coalesce(known_overview, overview) END AS overview,
       popularity, vote_average, vote_count,
       CASE WHEN has_image THEN image ELSE coalesce(known_image, image) END AS image,
       CASE WHEN has_language THEN language ELSE coalesce(known_language, language) END AS language,
       CASE WHEN has_genres THEN genres ELSE coalesce(known_genres, genres) END AS genres,
       list_filter([CASE WHEN has_title IS NOT TRUE AND known_title IS NOT NULL THEN 'title' END,
                    CASE WHEN has_release_date IS NOT TRUE AND known_release_date IS NOT NULL THEN 'release_date' END,
                    CASE WHEN has_overview IS NOT TRUE AND known_overview IS NOT NULL THEN 'overview' END,
                    CASE WHEN has_image IS NOT TRUE AND known_image IS NOT NULL THEN 'image' END,
                    CASE WHEN has_language IS NOT TRUE AND known_language IS NOT NULL THEN 'language' END,
                    CASE WHEN has_genres IS NOT TRUE AND known_genres IS NOT NULL THEN 'genres' END],
                   lambda x: x IS NOT NULL) AS filled
FROM f
