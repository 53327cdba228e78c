-- Exact per-column statistics of the exported usage columns, by field text.
WITH RECURSIVE tree(node) AS (
  SELECT rel_id FROM relations WHERE cluster = 'source' AND db_name = 'billing' AND schema_name = 'public'
    AND rel_name = 'usage'
  UNION ALL
  SELECT r.rel_id FROM tree t JOIN relations r ON r.parent_id = t.node WHERE r.cluster = 'source'
), recs AS (
  SELECT DISTINCT ON (rel_id, seg_id, line_no) rec FROM src_records
  WHERE rel_id IN (SELECT node FROM tree)
), fields AS (
  SELECT list_transform(regexp_extract_all(',' || rec, ',("(?:[^"]|"")*"|[^,]*)', 1),
    lambda f: CASE WHEN f = '' THEN NULL WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END) AS f
  FROM recs
), cols(pos, att_name) AS (
  VALUES (1, 'id'), (2, 'year'), (3, 'month'), (4, 'acct_id'), (5, 'amount'), (6, 'units'), (7, 'status'),
         (8, 'recorded_at'), (9, 'note')
), pairs AS (
  SELECT att_name, f[pos] AS v FROM fields, cols
), agg AS (
  SELECT att_name, count(*) AS n, count(v) AS nn, count(DISTINCT v) AS d, sum(strlen(v)) AS w
  FROM pairs GROUP BY att_name
)
SELECT att_name, (n - nn)::DOUBLE / n AS null_frac,
  CASE WHEN nn > 0 THEN w::DOUBLE / nn END AS avg_width,
  CASE WHEN d > 0.1 * n THEN -(d::DOUBLE / n) ELSE d::DOUBLE END AS n_distinct
FROM agg
