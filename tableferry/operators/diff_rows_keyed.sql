-- Per leaf of billing.public.usage (leaves matched by name) and id: missing
-- (source only), extra (destination only) or changed (the decoded rows of that
-- id differ as multisets; NULL equals NULL).  Records are split by a CSV field
-- pattern: an unquoted empty field is NULL, quotes are removed and undoubled.
WITH RECURSIVE tree(cluster, rel_id) AS (
  SELECT cluster, rel_id FROM relations WHERE db_name = 'billing' AND schema_name = 'public' AND rel_name = 'usage'
  UNION ALL
  SELECT r.cluster, r.rel_id FROM tree JOIN relations r ON r.parent_id = tree.rel_id AND r.cluster = tree.cluster
), leaves AS (
  SELECT t.cluster, t.rel_id, r.rel_name AS leaf_name FROM tree t JOIN relations r ON r.rel_id = t.rel_id
  WHERE t.rel_id NOT IN (SELECT parent_id FROM relations WHERE parent_id IS NOT NULL)
), recs AS (
  SELECT 'source' AS cluster, * FROM (SELECT DISTINCT rel_id, seg_id, line_no, rec FROM src_records)
  UNION ALL
  SELECT 'dest' AS cluster, * FROM (SELECT DISTINCT rel_id, seg_id, line_no, rec FROM dst_records)
), fields AS (
  SELECT l.cluster, l.leaf_name,
         list_transform(regexp_extract_all(',' || r.rec, ',("(?:[^"]|"")*"|[^,]*)', 1),
                        lambda x: CASE WHEN x = '' THEN NULL
                                  WHEN starts_with(x, '"') THEN replace(substr(x, 2, length(x) - 2), '""', '"')
                                  ELSE x END) AS f
  FROM recs r JOIN leaves l ON l.rel_id = r.rel_id AND l.cluster = r.cluster
), typed AS (
  SELECT cluster, leaf_name, TRY_CAST(f[1] AS BIGINT) AS id,
         ROW(TRY_CAST(f[2] AS INTEGER), TRY_CAST(f[3] AS INTEGER), TRY_CAST(f[4] AS BIGINT),
             TRY_CAST(f[5] AS DECIMAL(12, 2)), TRY_CAST(f[6] AS DOUBLE), f[7], TRY_CAST(f[8] AS TIMESTAMP), f[9]) AS v
  FROM fields
), copies AS (
  SELECT cluster, leaf_name, id, v, count(*) AS n FROM typed GROUP BY ALL
), paired AS (
  SELECT coalesce(s.leaf_name, d.leaf_name) AS leaf_name, coalesce(s.id, d.id) AS id,
         coalesce(s.n, 0) AS sn, coalesce(d.n, 0) AS dn
  FROM (SELECT * FROM copies WHERE cluster = 'source') s
  FULL OUTER JOIN (SELECT * FROM copies WHERE cluster = 'dest') d
    ON s.leaf_name = d.leaf_name AND s.id IS NOT DISTINCT FROM d.id AND s.v IS NOT DISTINCT FROM d.v
)
SELECT leaf_name, id,
       CASE WHEN sum(dn) = 0 THEN 'missing' WHEN sum(sn) = 0 THEN 'extra' ELSE 'changed' END AS kind
FROM paired GROUP BY leaf_name, id
HAVING sum(dn) = 0 OR sum(sn) = 0 OR bool_or(sn <> dn)
