-- Spread of each non-replicated source user table with rows over shards 0..7.
WITH ut AS (
  SELECT rel_id FROM relations
  WHERE cluster = 'source' AND rel_kind = 'r' AND db_name NOT IN ('template0', 'template1')
    AND schema_name <> 'information_schema' AND NOT starts_with(schema_name, 'pg_')
    AND coalesce(dist_policy, '') <> 'replicated'
), per AS (
  SELECT rel_id, seg_id, count(*) AS n FROM (SELECT DISTINCT rel_id, seg_id, line_no FROM src_records)
  WHERE rel_id IN (SELECT rel_id FROM ut) GROUP BY rel_id, seg_id
), grid AS (
  SELECT rel_id, s AS seg_id FROM (SELECT DISTINCT rel_id FROM per), range(8) r(s)
), full_ AS (
  SELECT g.rel_id, coalesce(p.n, 0) AS n FROM grid g LEFT JOIN per p USING (rel_id, seg_id)
)
SELECT rel_id, sum(n)::BIGINT AS rows, max(n)::BIGINT AS max_rows, min(n)::BIGINT AS min_rows,
  max(n) / (sum(n) / 8.0) AS skew
FROM full_ GROUP BY rel_id
