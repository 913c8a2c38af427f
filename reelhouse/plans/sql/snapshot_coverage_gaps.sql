-- Weekly days on which a feed is missing from captures or parsed tables.
WITH b AS (
  SELECT min(d) AS lo, max(d) AS hi FROM (
    SELECT snapshot_date AS d FROM movie_pages UNION ALL SELECT snapshot_date FROM episode_entries
    UNION ALL SELECT snapshot_date FROM feed_responses)
),
w AS (SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 7 DAY)) AS DATE) AS snapshot_date FROM b),
f AS (
  SELECT w.snapshot_date,
         EXISTS (SELECT 1 FROM movie_pages m WHERE m.snapshot_date = w.snapshot_date) AS has_movie_pages,
         EXISTS (SELECT 1 FROM episode_entries e WHERE e.snapshot_date = w.snapshot_date) AS has_episode_entries,
         EXISTS (SELECT 1 FROM feed_responses r WHERE r.snapshot_date = w.snapshot_date AND r.source = 'now_playing' AND (r.status = 200 AND r.body IS NOT NULL AND NOT regexp_full_match(r.body, '\s*')
         AND CASE WHEN json_valid(r.body) THEN json_type(r.body) IN ('OBJECT', 'ARRAY') ELSE false END)) AS has_movie_capture,
         EXISTS (SELECT 1 FROM feed_responses r WHERE r.snapshot_date = w.snapshot_date AND r.source = 'schedule' AND (r.status = 200 AND r.body IS NOT NULL AND NOT regexp_full_match(r.body, '\s*')
         AND CASE WHEN json_valid(r.body) THEN json_type(r.body) IN ('OBJECT', 'ARRAY') ELSE false END)) AS has_schedule_capture
  FROM w
)
SELECT * FROM f WHERE NOT (has_movie_pages AND has_episode_entries AND has_movie_capture AND has_schedule_capture)
