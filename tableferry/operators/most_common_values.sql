-- Ten most frequent field texts of each non-array subscriber column, ties by value.
WITH RECURSIVE tree(node) AS (
  SELECT rel_id FROM relations WHERE cluster = 'source' AND db_name = 'crm' AND schema_name = 'public'
    AND rel_name = 'subscribers'
  UNION ALL
  SELECT r.rel_id FROM tree t JOIN relations r ON r.parent_id = t.node WHERE r.cluster = 'source'
), recs AS (
  SELECT DISTINCT ON (rel_id, seg_id, line_no) rel_id, seg_id, line_no, rec FROM src_records
  WHERE rel_id IN (SELECT node FROM tree)
), f AS (
  SELECT rel_id, seg_id, line_no, list_transform(regexp_extract_all(',' || rec, ',("(?:[^"]|"")*"|[^,]*)', 1),
    lambda x: CASE WHEN x = '' THEN NULL WHEN x[1] = '"' THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
  FROM recs
)
, cols(pos, att_name) AS (
  VALUES (1, 'id'), (2, 'name'), (3, 'tier'), (4, 'region'), (5, 'signup_date'), (6, 'balance'), (7, 'email'),
         (8, 'is_active'), (10, 'tariff_id'), (11, 'contact'), (12, 'plan_period')
), total AS (SELECT count(*) AS n FROM f),
counts AS (SELECT att_name, f[pos] AS value, count(*) AS c FROM f, cols WHERE f[pos] IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY att_name ORDER BY c DESC, value COLLATE "C" ASC) AS rank FROM counts)
SELECT att_name, rank::INT AS rank, value, c::DOUBLE / n AS freq FROM ranked, total WHERE rank <= 10
