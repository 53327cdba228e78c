-- Order-independent checksum per source user table: XOR of MD5 digests in four 32-bit lanes.
WITH ut AS (
  SELECT rel_id FROM relations
  WHERE cluster = 'source' AND rel_kind = 'r' AND db_name NOT IN ('template0', 'template1')
    AND schema_name <> 'information_schema' AND NOT starts_with(schema_name, 'pg_')
), src AS (
  SELECT DISTINCT ON (rel_id, seg_id, line_no) rel_id, rec FROM src_records
), agg AS (
  SELECT rel_id, count(*) AS n,
    bit_xor(('0x' || substr(md5(rec), 1, 8))::BIGINT) AS l0,
    bit_xor(('0x' || substr(md5(rec), 9, 8))::BIGINT) AS l1,
    bit_xor(('0x' || substr(md5(rec), 17, 8))::BIGINT) AS l2,
    bit_xor(('0x' || substr(md5(rec), 25, 8))::BIGINT) AS l3
  FROM src GROUP BY rel_id
)
SELECT ut.rel_id, coalesce(n, 0) AS rows,
  printf('%08x%08x%08x%08x', coalesce(l0, 0), coalesce(l1, 0), coalesce(l2, 0), coalesce(l3, 0)) AS md5_xor
FROM ut LEFT JOIN agg USING (rel_id)
