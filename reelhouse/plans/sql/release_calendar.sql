-- Stored catalog rows and distinct ids per month of valid release dates.
SELECT CASE WHEN (regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND strftime(try_strptime(release_date, '%Y-%m-%d'), '%Y-%m-%d') = release_date) THEN substr(release_date, 1, 7) END AS release_month,
       count(*) AS n_rows, count(DISTINCT id) AS n_ids
FROM catalog_history GROUP BY 1
