-- Rows of crm.public.subscribers that role analyst may see.  The policies that
-- apply to analyst on this table are sub_active (permissive: is_active) and
-- sub_region (restrictive: region <> 'EU-NORTH'); a row is visible when the
-- permissive one is true and the restrictive one is true (NULL is not true).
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
), typed AS (
  SELECT TRY_CAST(f[1] AS BIGINT) AS id, f[4] AS region, TRY_CAST(f[8] AS BOOLEAN) AS is_active FROM fields
)
SELECT id, region, is_active FROM typed
WHERE coalesce(is_active, false) AND coalesce(region <> 'EU-NORTH', false)
