-- Distinct (a, b) combinations and functional-dependency degree for ordered column pairs.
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
, t AS (SELECT year::VARCHAR AS year, month::VARCHAR AS month, status, acct_id::VARCHAR AS acct_id FROM u),
p AS (
  SELECT 'year' AS att_a, 'month' AS att_b, year AS a, month AS b FROM t UNION ALL SELECT 'month', 'year', month, year FROM t
  UNION ALL SELECT 'year', 'status', year, status FROM t UNION ALL SELECT 'status', 'year', status, year FROM t
  UNION ALL SELECT 'year', 'acct_id', year, acct_id FROM t UNION ALL SELECT 'acct_id', 'year', acct_id, year FROM t
  UNION ALL SELECT 'month', 'status', month, status FROM t UNION ALL SELECT 'status', 'month', status, month FROM t
  UNION ALL SELECT 'month', 'acct_id', month, acct_id FROM t UNION ALL SELECT 'acct_id', 'month', acct_id, month FROM t
  UNION ALL SELECT 'status', 'acct_id', status, acct_id FROM t UNION ALL SELECT 'acct_id', 'status', acct_id, status FROM t
), combos AS (SELECT att_a, att_b, a, b, count(*) AS n FROM p GROUP BY ALL),
per_a AS (SELECT att_a, att_b, a, count(*) AS groups, sum(n) AS rows FROM combos GROUP BY ALL),
total AS (SELECT count(*) AS n FROM t)
SELECT att_a, att_b, (SELECT count(*) FROM combos c WHERE c.att_a = per_a.att_a AND c.att_b = per_a.att_b)::BIGINT
    AS n_distinct_ab,
  coalesce(sum(rows) FILTER (WHERE groups = 1), 0)::DOUBLE / (SELECT n FROM total) AS degree
FROM per_a GROUP BY att_a, att_b
