-- Emails held by more than one subscriber row: rows, distinct tiers, rows with NULL tier.
WITH RECURSIVE tree(node) AS (
  SELECT rel_id FROM relations WHERE cluster = 'source' AND db_name = 'crm' AND schema_name = 'public'
    AND rel_name = 'subscribers'
  UNION ALL
  SELECT r.rel_id FROM tree t JOIN relations r ON r.parent_id = t.node WHERE r.cluster = 'source'
), recs AS (
  SELECT DISTINCT ON (rel_id, seg_id, line_no) rel_id, seg_id, line_no, rec FROM src_records
  WHERE rel_id IN (SELECT node FROM tree)
), f AS (
  SELECT rel_id, seg_id, line_no, list_transform(regexp_extract_all(',' || rec, ',("(?:[^"]|"")*"|[^,]*)', 1),
    lambda x: CASE WHEN x = '' THEN NULL WHEN x[1] = '"' THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
  FROM recs
)

SELECT f[7] AS email, count(*)::BIGINT AS rows, list_sort(list(DISTINCT f[3]) FILTER (WHERE f[3] IS NOT NULL)) AS tiers,
  count(*) FILTER (WHERE f[3] IS NULL)::BIGINT AS null_tier_rows
FROM f WHERE f[7] IS NOT NULL GROUP BY f[7] HAVING count(*) > 1
