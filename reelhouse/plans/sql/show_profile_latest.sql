-- One profile per show from its most recent listing.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY "show".id
           ORDER BY snapshot_date DESC, "show".updated DESC NULLS LAST, id DESC,
                    "show".weight DESC NULLS LAST, "show".rating.average DESC NULLS LAST) AS rn
  FROM episode_entries WHERE "show".id IS NOT NULL
),
seen AS (SELECT "show".id AS show_id, count(DISTINCT id) AS episodes_seen FROM episode_entries WHERE "show".id IS NOT NULL GROUP BY 1)
SELECT "show".id AS show_id, "show".name AS name, "show".type AS type, "show".language AS language,
       "show".genres AS genres, "show".status AS status, "show".weight AS weight,
       "show".rating.average AS rating_average, "show".network.id AS network_id,
       "show".image.original AS image_original, "show".premiered AS premiered,
       snapshot_date AS last_listed, seen.episodes_seen
FROM r JOIN seen ON seen.show_id = r."show".id WHERE rn = 1
