-- Each record's place among the popularity values of its feed and day; equal values count half.
WITH r AS (
  SELECT 'now_playing' AS source, snapshot_date, CASE WHEN m.id <> 0 THEN m.id END AS id,
         CASE WHEN m.title IS NULL OR m.title = '' THEN m.original_title ELSE m.title END AS title,
         CASE WHEN m.popularity <> 0 THEN m.popularity END AS popularity
  FROM (SELECT snapshot_date, unnest(results) AS m FROM movie_pages)
  UNION ALL
  SELECT 'schedule', snapshot_date, id, "show".name,
         CASE WHEN "show".rating.average <> 0 THEN "show".rating.average
              WHEN "show".weight <> 0 THEN CAST("show".weight AS DOUBLE) END
  FROM episode_entries
),
v AS (SELECT source, snapshot_date, popularity, count(*) AS n FROM r WHERE popularity IS NOT NULL GROUP BY ALL),
s AS (
  SELECT a.source, a.snapshot_date, a.popularity,
         (sum(CASE WHEN b.popularity < a.popularity THEN b.n ELSE 0 END) + any_value(a.n) / 2) / sum(b.n) AS score
  FROM v a JOIN v b ON a.source = b.source AND a.snapshot_date = b.snapshot_date
  GROUP BY ALL
)
SELECT r.source, r.snapshot_date, r.id, r.title, r.popularity, s.score
FROM r LEFT JOIN s ON r.source = s.source AND r.snapshot_date = s.snapshot_date AND r.popularity = s.popularity
