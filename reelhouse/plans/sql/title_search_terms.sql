-- Term-to-title postings over stored catalog titles.
WITH t AS (
  SELECT id, snapshot_date,
         unnest(list_distinct(list_filter(regexp_split_to_array(lower(title), '[^\p{L}\p{M}\p{N}]+'), lambda x: x <> ''))) AS term
  FROM catalog_history WHERE id IS NOT NULL AND title IS NOT NULL
)
SELECT term, id, count(*) AS n_rows, min(snapshot_date) AS first_day FROM t GROUP BY term, id
