-- Per day, which movie list pages were captured, missing or captured twice.
WITH d AS (
  SELECT snapshot_date, max(total_pages) AS pages_expected, count(DISTINCT page) AS pages_captured,
         count(*) AS n, coalesce(sum(len(results)), 0) AS results_total
  FROM movie_pages GROUP BY 1
),
e AS (
  SELECT snapshot_date, unnest(generate_series(1, pages_expected)) AS page FROM d WHERE pages_expected >= 1
  EXCEPT
  SELECT snapshot_date, page FROM movie_pages
),
m AS (SELECT snapshot_date, list_sort(list(page)) AS missing FROM e GROUP BY 1)
SELECT d.snapshot_date, d.pages_expected, d.pages_captured,
       coalesce(m.missing, CAST([] AS BIGINT[])) AS missing_pages,
       d.n - d.pages_captured AS extra_captures, CAST(d.results_total AS BIGINT) AS results_total
FROM d LEFT JOIN m USING (snapshot_date)
