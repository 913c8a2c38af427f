-- One row per results element of every captured movie page, with its 1-based position.
SELECT page_key, snapshot_date, page, CAST(position AS INTEGER) AS position,
       m.adult, m.backdrop_path, m.genre_ids, m.id, m.original_language, m.original_title,
       m.overview, m.popularity, m.poster_path, m.release_date, m.title, m.video,
       m.vote_average, m.vote_count
FROM (SELECT page_key, snapshot_date, page, unnest(results) AS m,
             generate_subscripts(results, 1) AS position
      FROM movie_pages)
