-- Rows and export-stream bytes per source table, leaf and partition subtree.
WITH RECURSIVE scope AS (
  SELECT rel_id, rel_kind FROM relations
  WHERE cluster = 'source' AND rel_kind IN ('r', 'p') AND db_name NOT IN ('template0', 'template1')
    AND schema_name <> 'information_schema' AND NOT starts_with(schema_name, 'pg_')
), tree(anc, node, kind) AS (  -- every child of a partitioned table is a partition
  SELECT rel_id, rel_id, rel_kind FROM scope
  UNION ALL
  SELECT t.anc, r.rel_id, r.rel_kind FROM tree t JOIN relations r ON r.parent_id = t.node
  WHERE r.cluster = 'source' AND t.kind = 'p'
), leafstats AS (
  SELECT rel_id, count(*) AS n, sum(strlen(rec) + 1) AS b
  FROM (SELECT DISTINCT ON (rel_id, seg_id, line_no) rel_id, rec FROM src_records) GROUP BY rel_id
)
SELECT s.rel_id, s.rel_kind, coalesce(sum(l.n), 0)::BIGINT AS rows, coalesce(sum(l.b), 0)::BIGINT AS bytes
FROM scope s JOIN tree t ON t.anc = s.rel_id AND t.kind = 'r'
LEFT JOIN leafstats l ON l.rel_id = t.node
GROUP BY s.rel_id, s.rel_kind
UNION ALL
SELECT s.rel_id, s.rel_kind, 0, 0 FROM scope s
WHERE NOT EXISTS (SELECT 1 FROM tree t WHERE t.anc = s.rel_id AND t.kind = 'r')
