-- The leaves of each schedule entry's nested show, rating and image objects.
SELECT id, snapshot_date, airdate, summary,
       "show".name AS show_name, "show".summary AS show_summary, "show".weight AS show_weight,
       "show".language AS show_language, "show".genres AS show_genres,
       "show".rating.average AS rating_average,
       "show".image.original AS image_original, "show".image.medium AS image_medium
FROM episode_entries
