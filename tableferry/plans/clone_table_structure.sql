-- Columns of the structure-only clone of billing.public.usage, in source order,
-- with the Spark type each source type maps to and nullability from NOT NULL.
WITH rel AS (
  SELECT rel_id FROM relations
  WHERE cluster = 'source' AND db_name = 'billing' AND schema_name = 'public' AND rel_name = 'usage'
), cols AS (
  SELECT DISTINCT ON (rel_id, attnum) * FROM attributes WHERE rel_id IN (SELECT rel_id FROM rel)
)
SELECT CAST(attnum AS INTEGER) AS attnum, att_name,
  CASE
    WHEN type_text = 'bigint' THEN 'bigint'
    WHEN type_text = 'integer' THEN 'int'
    WHEN type_text LIKE 'numeric(%' THEN 'decimal' || substr(type_text, 8)
    WHEN type_text = 'double precision' THEN 'double'
    WHEN type_text = 'timestamp without time zone' THEN 'timestamp_ntz'
    WHEN type_text = 'timestamp with time zone' THEN 'timestamp'
    WHEN type_text = 'date' THEN 'date'
    WHEN type_text = 'boolean' THEN 'boolean'
    ELSE 'string'
  END AS spark_type,
  NOT not_null AS nullable
FROM cols
