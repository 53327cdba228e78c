-- Stored generated amount_cents of usage rows: amount * 100 rounded half away from zero.
WITH RECURSIVE tree(node) AS (
  SELECT rel_id FROM relations WHERE cluster = 'source' AND db_name = 'billing' AND schema_name = 'public'
    AND rel_name = 'usage'
  UNION ALL
  SELECT r.rel_id FROM tree t JOIN relations r ON r.parent_id = t.node WHERE r.cluster = 'source'
), recs AS (
  SELECT DISTINCT ON (rel_id, seg_id, line_no) rel_id, seg_id, line_no, rec FROM src_records
  WHERE rel_id IN (SELECT node FROM tree)
), f AS (
  SELECT rel_id, seg_id, line_no, list_transform(regexp_extract_all(',' || rec, ',("(?:[^"]|"")*"|[^,]*)', 1),
    lambda x: CASE WHEN x = '' THEN NULL WHEN x[1] = '"' THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
  FROM recs
), u AS (
  SELECT rel_id, seg_id, line_no, f[1]::BIGINT AS id, f[2]::INT AS year, f[3]::INT AS month, f[4]::BIGINT AS acct_id,
    f[5]::DECIMAL(12,2) AS amount, f[6]::DOUBLE AS units, f[7] AS status, f[8]::TIMESTAMP AS recorded_at, f[9] AS note
  FROM f
)

SELECT id, amount, round(amount * 100)::BIGINT AS amount_cents FROM u
