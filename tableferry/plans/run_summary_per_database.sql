-- Distinct tables succeeded, skipped and failed per run and source database.
WITH l AS (SELECT DISTINCT * FROM run_ledger)
SELECT run_id, src_db,
  count(DISTINCT CASE WHEN status = 'succeeded' THEN (src_schema, src_name) END) AS succeeded,
  count(DISTINCT CASE WHEN status = 'skipped' THEN (src_schema, src_name) END) AS skipped,
  count(DISTINCT CASE WHEN status = 'failed' THEN (src_schema, src_name) END) AS failed
FROM l GROUP BY run_id, src_db
