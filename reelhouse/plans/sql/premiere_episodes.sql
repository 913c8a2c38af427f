-- First episodes of first seasons with when they were first listed.
WITH p AS (
  SELECT "show".id AS show_id, id AS episode_id, snapshot_date, airdate FROM episode_entries
  WHERE type = 'regular' AND season = 1 AND number = 1 AND "show".id IS NOT NULL
),
f AS (SELECT show_id, episode_id, min(snapshot_date) AS first_listed, count(*) AS n_listings FROM p GROUP BY 1, 2)
SELECT f.show_id, f.episode_id, f.first_listed, f.n_listings,
       (SELECT min(airdate) FROM p WHERE p.show_id = f.show_id AND p.episode_id = f.episode_id
                                     AND p.snapshot_date = f.first_listed) AS airdate
FROM f
