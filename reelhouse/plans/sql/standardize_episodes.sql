-- Every schedule entry mapped to the ten-field standard record.
SELECT snapshot_date,
       "show".name AS title,
       airdate AS release_date,
       CASE WHEN summary IS NULL OR summary = '' THEN "show".summary ELSE summary END AS overview,
       CASE WHEN "show".rating.average <> 0 THEN "show".rating.average
            WHEN "show".weight <> 0 THEN CAST("show".weight AS DOUBLE) END AS popularity,
       CASE WHEN "show".rating.average <> 0 THEN "show".rating.average END AS vote_average,
       CAST(NULL AS BIGINT) AS vote_count,
       CASE WHEN "show".image IS NULL THEN NULL
            WHEN "show".image.original IS NULL OR "show".image.original = '' THEN "show".image.medium
            ELSE "show".image.original END AS image,
       "show".language AS language,
       "show".genres AS genres,
       id
FROM episode_entries
