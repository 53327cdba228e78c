-- Rows of crm.public.subscribers breaking the target's rules: tier_domain (tier
-- one of B, S, G, P), region_enum (region one of the target enum's labels) and
-- name_length (name at most 40 characters); NULL passes every rule.
WITH RECURSIVE tree(rel_id) AS (
  SELECT rel_id FROM relations
  WHERE cluster = 'source' AND db_name = 'crm' AND schema_name = 'public' AND rel_name = 'subscribers'
  UNION ALL
  SELECT r.rel_id FROM tree JOIN relations r ON r.parent_id = tree.rel_id AND r.cluster = 'source'
), leaves AS (
  SELECT rel_id FROM tree WHERE rel_id NOT IN (SELECT parent_id FROM relations WHERE parent_id IS NOT NULL)
), fields AS (
  SELECT list_transform(regexp_extract_all(',' || r.rec, ',("(?:[^"]|"")*"|[^,]*)', 1),
                        lambda x: CASE WHEN x = '' THEN NULL
                                       WHEN starts_with(x, '"') THEN replace(substr(x, 2, length(x) - 2), '""', '"')
                                       ELSE x END) AS f
  FROM (SELECT DISTINCT rel_id, seg_id, line_no, rec FROM src_records) r JOIN leaves USING (rel_id)
), checked AS (
  SELECT TRY_CAST(f[1] AS BIGINT) AS id,
         list_sort(list_filter([
           CASE WHEN length(f[2]) > 40 THEN 'name_length' END,
           CASE WHEN f[4] NOT IN ('EU-NORTH', 'EU-SOUTH', 'NA-EAST', 'NA-WEST', 'APAC') THEN 'region_enum' END,
           CASE WHEN f[3] NOT IN ('B', 'S', 'G', 'P') THEN 'tier_domain' END], lambda x: x IS NOT NULL)) AS failed
  FROM fields
)
SELECT id, failed FROM checked WHERE len(failed) > 0
