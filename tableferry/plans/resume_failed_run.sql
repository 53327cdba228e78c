-- User tables whose latest ledger outcome is not a success, or that never ran.
WITH ut AS (
  SELECT db_name AS src_db, schema_name AS src_schema, rel_name AS src_name FROM relations
  WHERE cluster = 'source' AND rel_kind = 'r' AND db_name NOT IN ('template0', 'template1')
    AND schema_name <> 'information_schema' AND NOT starts_with(schema_name, 'pg_')
), l AS (SELECT DISTINCT * FROM run_ledger),
latest AS (
  SELECT src_db, src_schema, src_name, arg_max(status, run_id) AS last_status, max(run_id) AS last_run_id
  FROM l GROUP BY ALL
)
SELECT ut.src_db, ut.src_schema, ut.src_name, last_status, last_run_id
FROM ut LEFT JOIN latest USING (src_db, src_schema, src_name)
WHERE last_status IS NULL OR last_status <> 'succeeded'
