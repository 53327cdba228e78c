-- UNIQUE and PRIMARY KEY violations of t_ints_b(i).
WITH recs AS (
  SELECT DISTINCT ON (rel_id, seg_id, line_no) rec FROM src_records
  WHERE rel_id = (SELECT rel_id FROM relations WHERE cluster = 'source' AND db_name = 'billing'
                  AND schema_name = 'public' AND rel_name = 't_ints_b')
), v AS (SELECT CASE WHEN rec = '' THEN NULL ELSE rec::INT END AS i FROM recs),
dup AS (SELECT i, count(*) AS rows FROM v WHERE i IS NOT NULL GROUP BY i HAVING count(*) > 1)
SELECT 'unique' AS rule, i, rows FROM dup
UNION ALL SELECT 'primary_key', i, rows FROM dup
UNION ALL SELECT 'primary_key', NULL, count(*) FROM v WHERE i IS NULL HAVING count(*) > 0
