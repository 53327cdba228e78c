-- What billing.public.t_ints_a and billing.public.t_empty hold after a truncate
-- copy: a non-empty source replaces the destination's rows; an empty source is
-- skipped and its destination keeps the rows it had.
WITH rel AS (
  SELECT cluster, rel_id, rel_name FROM relations
  WHERE db_name = 'billing' AND schema_name = 'public' AND rel_name IN ('t_ints_a', 't_empty')
), src AS (
  SELECT rel.rel_name, s.rec FROM (SELECT DISTINCT rel_id, seg_id, line_no, rec FROM src_records) s
  JOIN rel ON rel.rel_id = s.rel_id AND rel.cluster = 'source'
), dst AS (
  SELECT rel.rel_name, d.rec FROM (SELECT DISTINCT rel_id, seg_id, line_no, rec FROM dst_records) d
  JOIN rel ON rel.rel_id = d.rel_id AND rel.cluster = 'dest'
)
SELECT rel_name AS dst_name, TRY_CAST(NULLIF(rec, '') AS INTEGER) AS i FROM src
UNION ALL
SELECT rel_name, TRY_CAST(NULLIF(rec, '') AS INTEGER) FROM dst WHERE rel_name NOT IN (SELECT rel_name FROM src)
