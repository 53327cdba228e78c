-- Change class per source user table against its last successful copy's saved markers.
WITH ut AS (
  SELECT rel_id, db_name AS src_db, schema_name AS src_schema, rel_name AS src_name, mod_count, last_ddl_at
  FROM relations
  WHERE cluster = 'source' AND rel_kind = 'r' AND db_name NOT IN ('template0', 'template1')
    AND schema_name <> 'information_schema' AND NOT starts_with(schema_name, 'pg_')
), ok AS (
  -- The markers of the last successful line, even when they are NULL.
  SELECT src_db, src_schema, src_name, last.m AS m, last.t AS t FROM (
    SELECT src_db, src_schema, src_name, arg_max({'m': src_mod_count, 't': src_last_ddl_at}, run_id) AS last
    FROM (SELECT DISTINCT * FROM run_ledger) WHERE status = 'succeeded' GROUP BY ALL)
)
SELECT ut.rel_id,
  CASE WHEN ok.src_db IS NULL THEN 'new'
       WHEN ut.mod_count IS NULL THEN 'no_marker'
       WHEN ut.last_ddl_at IS DISTINCT FROM ok.t THEN 'schema'
       WHEN ut.mod_count IS DISTINCT FROM ok.m THEN 'data'
       ELSE 'unchanged' END AS change
FROM ut LEFT JOIN ok USING (src_db, src_schema, src_name)
