-- Each network's entries, shows, episodes and share per day.
WITH n AS (
  SELECT snapshot_date, "show".network.id AS network_id, count(*) AS n_entries,
         count(DISTINCT "show".id) AS n_shows, count(DISTINCT id) AS n_episodes
  FROM episode_entries GROUP BY 1, 2
)
SELECT snapshot_date, network_id, n_entries, n_shows, n_episodes,
       n_entries / sum(n_entries) OVER (PARTITION BY snapshot_date) AS share
FROM n
