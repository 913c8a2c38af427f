-- Every usable listing compared with all others of its network.
WITH l AS (
  SELECT id, airstamp, runtime, "show".network.id AS network_id, "show".name AS show_name,
         row_number() OVER (PARTITION BY id ORDER BY snapshot_date DESC, airstamp DESC NULLS LAST, runtime DESC NULLS LAST,
                            "show".network.id DESC NULLS LAST, "show".name DESC NULLS LAST) AS rn
  FROM episode_entries
),
u AS (
  SELECT id, network_id, show_name, TRY_CAST(airstamp AS TIMESTAMPTZ) AS starts_at,
         TRY_CAST(airstamp AS TIMESTAMPTZ) + to_minutes(runtime) AS ends_at
  FROM l WHERE rn = 1 AND network_id IS NOT NULL AND runtime > 0 AND TRY_CAST(airstamp AS TIMESTAMPTZ) IS NOT NULL
    AND regexp_full_match(airstamp, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d[+-]\d\d:\d\d')
)
SELECT a.id, a.network_id, any_value(a.show_name) AS show_name, any_value(a.starts_at) AS starts_at, any_value(a.ends_at) AS ends_at,
       min(b.starts_at) FILTER (b.starts_at > a.starts_at) AS next_start,
       count(*) FILTER (a.id <> b.id AND a.starts_at < b.ends_at AND b.starts_at < a.ends_at) AS clashes
FROM u a JOIN u b ON a.network_id = b.network_id
GROUP BY a.id, a.network_id
