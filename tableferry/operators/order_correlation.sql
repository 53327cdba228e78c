-- Pearson correlation of storage rank and value rank per column and shard of one leaf.
WITH recs AS (
  SELECT DISTINCT ON (rel_id, seg_id, line_no) seg_id, line_no, rec FROM src_records
  WHERE rel_id = (SELECT rel_id FROM relations WHERE cluster = 'source' AND rel_name = 'usage_1_prt_y2026_2_prt_q4')
), f AS (
  SELECT seg_id, line_no, list_transform(regexp_extract_all(',' || rec, ',("(?:[^"]|"")*"|[^,]*)', 1),
    lambda x: CASE WHEN x = '' THEN NULL WHEN x[1] = '"' THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
  FROM recs
), vals AS (
  SELECT 'id' AS att_name, seg_id, line_no, f[1]::DOUBLE AS v FROM f
  UNION ALL SELECT 'amount', seg_id, line_no, f[5]::DOUBLE FROM f
  UNION ALL SELECT 'recorded_at', seg_id, line_no, epoch_us(f[8]::TIMESTAMP)::DOUBLE FROM f
), ranked AS (
  SELECT att_name, seg_id, row_number() OVER (PARTITION BY att_name, seg_id ORDER BY line_no) AS sr,
    row_number() OVER (PARTITION BY att_name, seg_id ORDER BY v, line_no) AS vr
  FROM vals WHERE v IS NOT NULL
)
SELECT att_name, seg_id, CASE WHEN count(*) >= 2 THEN corr(sr, vr) END AS correlation FROM ranked GROUP BY ALL
