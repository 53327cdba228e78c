-- Row counts of source user tables against same-named destination tables that exist.
WITH ut AS (
  SELECT rel_id, db_name, schema_name, rel_name FROM relations
  WHERE cluster = 'source' AND rel_kind = 'r' AND db_name NOT IN ('template0', 'template1')
    AND schema_name <> 'information_schema' AND NOT starts_with(schema_name, 'pg_')
), d AS (SELECT rel_id AS dst_id, db_name, schema_name, rel_name FROM relations WHERE cluster = 'dest'),
s_n AS (SELECT rel_id, count(*) AS n FROM (SELECT DISTINCT rel_id, seg_id, line_no FROM src_records) GROUP BY rel_id),
d_n AS (SELECT rel_id, count(*) AS n FROM (SELECT DISTINCT rel_id, seg_id, line_no FROM dst_records) GROUP BY rel_id)
SELECT ut.db_name AS src_db, ut.schema_name AS src_schema, ut.rel_name AS src_name,
  coalesce(s_n.n, 0) AS src_rows, coalesce(d_n.n, 0) AS dst_rows, coalesce(s_n.n, 0) = coalesce(d_n.n, 0) AS equal
FROM ut JOIN d USING (db_name, schema_name, rel_name)
LEFT JOIN s_n ON s_n.rel_id = ut.rel_id LEFT JOIN d_n ON d_n.rel_id = d.dst_id
