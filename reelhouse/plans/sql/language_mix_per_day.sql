-- Rows per stored day, language column and value.
SELECT snapshot_date, 'language' AS field, language AS value, count(*) AS n_rows
FROM catalog_history WHERE language IS NOT NULL GROUP BY snapshot_date, language
UNION ALL
SELECT snapshot_date, 'original_language', original_language, count(*)
FROM catalog_history WHERE original_language IS NOT NULL GROUP BY snapshot_date, original_language
