-- Subscriber rows per region list leaf, exact matching, NULL to default.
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
, labels AS (
  SELECT CASE WHEN f[4] IN ('EU-NORTH', 'EU-SOUTH') THEN 'eu' WHEN f[4] IN ('NA-EAST', 'NA-WEST') THEN 'na'
    WHEN f[4] = 'APAC' THEN 'apac' ELSE 'default' END AS leaf FROM f
)
SELECT l.leaf, count(labels.leaf)::BIGINT AS rows
FROM (VALUES ('eu'), ('na'), ('apac'), ('default')) l(leaf) LEFT JOIN labels USING (leaf) GROUP BY l.leaf
