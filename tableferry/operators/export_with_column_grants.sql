-- Columns each asked role may export from crm.public.subscribers: every column
-- when the table grants the role, else the columns granted to it; analyst is
-- renamed analyst_v2, other roles keep their names.
WITH rel AS (
  SELECT rel_id, coalesce(select_roles, []) AS table_roles FROM relations
  WHERE cluster = 'source' AND db_name = 'crm' AND schema_name = 'public' AND rel_name = 'subscribers'
), cols AS (
  SELECT DISTINCT ON (rel_id, attnum) rel_id, attnum, att_name, select_roles FROM attributes
), asked(role, mapped) AS (
  VALUES ('analyst', 'analyst_v2'), ('crm_admin', 'crm_admin'), ('support', 'support'), ('nobody', 'nobody')
)
SELECT asked.mapped AS role, CAST(cols.attnum AS INTEGER) AS attnum, cols.att_name
FROM rel JOIN cols USING (rel_id) CROSS JOIN asked
WHERE list_contains(rel.table_roles, asked.role) OR coalesce(list_contains(cols.select_roles, asked.role), false)
