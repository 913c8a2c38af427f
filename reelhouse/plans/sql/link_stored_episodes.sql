-- Every stored row that is not a movie's, with the shows that it can belong to.
WITH listing AS (
  SELECT DISTINCT "show".id AS show_id, "show".name AS title, nullif("show".language, '') AS language,
         coalesce(nullif("show".image.original, ''), nullif("show".image.medium, '')) AS image,
         CASE WHEN len("show".genres) > 0 THEN "show".genres END AS genres
  FROM episode_entries WHERE "show".id IS NOT NULL
),
stored AS (
  SELECT row_number() OVER () AS n, snapshot_date, id, title, nullif(image, '') AS image, nullif(original_language, '') AS language,
         CASE WHEN len(genres) > 0 THEN genres END AS genres
  FROM catalog_history
  WHERE (vote_average IS NULL AND vote_count IS NULL AND language IS NULL)
     OR vote_average_tv IS NOT NULL OR vote_count_tv IS NOT NULL OR original_language IS NOT NULL
),
named AS (SELECT DISTINCT n, show_id, s.image, s.language, s.genres FROM stored s JOIN listing l ON s.title = l.title WHERE s.title <> ''),
candidate AS (
  SELECT n, show_id FROM named c JOIN listing l USING (show_id) GROUP BY n, show_id
  HAVING (any_value(c.image) IS NULL OR count(l.image) = 0 OR bool_or(l.image IS NOT NULL AND l.image = c.image))
     AND (any_value(c.language) IS NULL OR count(l.language) = 0 OR bool_or(l.language IS NOT NULL AND l.language = c.language))
     AND (any_value(c.genres) IS NULL OR count(l.genres) = 0 OR bool_or(l.genres IS NOT NULL AND l.genres = c.genres))
),
counted AS (SELECT n, count(*) AS candidates, min(show_id) AS show_id FROM candidate GROUP BY n)
SELECT snapshot_date, id, title, coalesce(candidates, 0) AS candidates, CASE WHEN candidates = 1 THEN show_id END AS show_id
FROM stored LEFT JOIN counted USING (n)
