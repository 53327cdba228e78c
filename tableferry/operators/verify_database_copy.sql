-- Per source user table: counts and XOR checksums on both sides, and a verdict.
WITH ut AS (
  SELECT rel_id, db_name, schema_name, rel_name FROM relations
  WHERE cluster = 'source' AND rel_kind = 'r' AND db_name NOT IN ('template0', 'template1')
    AND schema_name <> 'information_schema' AND NOT starts_with(schema_name, 'pg_')
), dst_rel AS (
  SELECT rel_id AS dst_id, db_name, schema_name, rel_name FROM relations WHERE cluster = 'dest'
), recs AS (
  SELECT DISTINCT ON (rel_id, seg_id, line_no) rel_id, rec FROM src_records
  UNION ALL
  SELECT DISTINCT ON (rel_id, seg_id, line_no) rel_id, rec FROM dst_records
), fp AS (
  SELECT rel_id, count(*) AS n,
    printf('%08x%08x%08x%08x',
      bit_xor(('0x' || substr(md5(rec), 1, 8))::BIGINT), bit_xor(('0x' || substr(md5(rec), 9, 8))::BIGINT),
      bit_xor(('0x' || substr(md5(rec), 17, 8))::BIGINT), bit_xor(('0x' || substr(md5(rec), 25, 8))::BIGINT)) AS x
  FROM recs GROUP BY rel_id
), j AS (
  SELECT ut.db_name AS src_db, ut.schema_name AS src_schema, ut.rel_name AS src_name,
    coalesce(s.n, 0) AS src_rows, coalesce(s.x, repeat('0', 32)) AS src_xor,
    d.dst_id, CASE WHEN d.dst_id IS NOT NULL THEN coalesce(t.n, 0) END AS dst_rows,
    CASE WHEN d.dst_id IS NOT NULL THEN coalesce(t.x, repeat('0', 32)) END AS dst_xor
  FROM ut LEFT JOIN dst_rel d USING (db_name, schema_name, rel_name)
  LEFT JOIN fp s ON s.rel_id = ut.rel_id LEFT JOIN fp t ON t.rel_id = d.dst_id
)
SELECT src_db, src_schema, src_name, src_rows, dst_rows, src_xor, dst_xor,
  CASE WHEN dst_id IS NULL THEN 'missing_destination' WHEN src_rows <> dst_rows THEN 'count_mismatch'
       WHEN src_xor <> dst_xor THEN 'content_mismatch' ELSE 'match' END AS verdict
FROM j
