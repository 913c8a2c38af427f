-- Runs of missing episode numbers, found by listing every number up to the season's largest.
WITH p AS (SELECT DISTINCT "show".id AS show_id, season, number FROM episode_entries
           WHERE "show".id IS NOT NULL AND season IS NOT NULL AND number >= 1),
every AS (SELECT show_id, season, unnest(range(1, max(number) + 1)) AS number FROM p GROUP BY show_id, season),
m AS (SELECT * FROM every ANTI JOIN p USING (show_id, season, number)),
r AS (SELECT *, number - row_number() OVER (PARTITION BY show_id, season ORDER BY number) AS run FROM m)
SELECT show_id, season, min(number) AS first_missing, max(number) AS last_missing, count(*) AS n_missing
FROM r GROUP BY show_id, season, run
