-- Multiset difference of t_ints_a and t_empty between source and destination.
WITH names(n) AS (VALUES ('t_ints_a'), ('t_empty')),
rels AS (
  SELECT r.rel_id, r.cluster, r.rel_name FROM relations r JOIN names ON r.rel_name = names.n
  WHERE r.db_name = 'billing' AND r.schema_name = 'public'
), s AS (
  SELECT rel_name AS table_name, CASE WHEN rec = '' THEN NULL ELSE rec::INT END AS i, count(*) AS c
  FROM (SELECT DISTINCT ON (rel_id, seg_id, line_no) rel_id, rec FROM src_records) x
  JOIN rels USING (rel_id) WHERE cluster = 'source' GROUP BY ALL
), d AS (
  SELECT rel_name AS table_name, CASE WHEN rec = '' THEN NULL ELSE rec::INT END AS i, count(*) AS c
  FROM (SELECT DISTINCT ON (rel_id, seg_id, line_no) rel_id, rec FROM dst_records) x
  JOIN rels USING (rel_id) WHERE cluster = 'dest' GROUP BY ALL
), j AS (
  SELECT coalesce(s.table_name, d.table_name) AS table_name, coalesce(s.i, d.i) AS i,
    coalesce(s.c, 0) AS sc, coalesce(d.c, 0) AS dc
  FROM s FULL OUTER JOIN d ON s.table_name = d.table_name AND s.i IS NOT DISTINCT FROM d.i
)
SELECT table_name, i, CASE WHEN sc > dc THEN 'missing' ELSE 'extra' END AS side, abs(sc - dc)::BIGINT AS copies
FROM j WHERE sc <> dc
