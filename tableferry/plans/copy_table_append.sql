-- billing.public.t_ints_a after one append run: the destination's earlier rows
-- plus every source row, duplicates kept (an empty field is NULL).
WITH rel AS (
  SELECT cluster, rel_id FROM relations
  WHERE db_name = 'billing' AND schema_name = 'public' AND rel_name = 't_ints_a'
)
SELECT TRY_CAST(NULLIF(s.rec, '') AS INTEGER) AS i
FROM (SELECT DISTINCT rel_id, seg_id, line_no, rec FROM src_records) s
JOIN rel ON rel.rel_id = s.rel_id AND rel.cluster = 'source'
UNION ALL
SELECT TRY_CAST(NULLIF(d.rec, '') AS INTEGER)
FROM (SELECT DISTINCT rel_id, seg_id, line_no, rec FROM dst_records) d
JOIN rel ON rel.rel_id = d.rel_id AND rel.cluster = 'dest'
