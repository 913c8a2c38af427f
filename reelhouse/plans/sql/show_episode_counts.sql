-- Schedule entries and distinct episodes per show and day.
SELECT "show".id AS show_id, snapshot_date, count(*) AS n_entries, count(DISTINCT id) AS n_episodes
FROM episode_entries WHERE "show".id IS NOT NULL GROUP BY 1, 2
