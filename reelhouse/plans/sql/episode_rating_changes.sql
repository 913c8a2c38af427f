-- Episodes whose show rating or weight changed between listing days.
WITH l AS (
  SELECT id, snapshot_date, "show".rating.average AS rating, "show".weight AS weight,
         row_number() OVER (PARTITION BY id, snapshot_date
                            ORDER BY "show".updated DESC NULLS LAST, "show".weight DESC NULLS LAST,
                                     "show".rating.average DESC NULLS LAST) AS rn
  FROM episode_entries WHERE "show" IS NOT NULL
),
x AS (
  SELECT id, lag(snapshot_date) OVER w AS from_day, snapshot_date AS to_day,
         lag(rating) OVER w AS old_rating, rating AS new_rating,
         lag(weight) OVER w AS old_weight, weight AS new_weight
  FROM l WHERE rn = 1
  WINDOW w AS (PARTITION BY id ORDER BY snapshot_date)
)
SELECT * FROM x
WHERE from_day IS NOT NULL AND (old_rating IS DISTINCT FROM new_rating OR old_weight IS DISTINCT FROM new_weight)
