WITH copies AS (
  SELECT segment_id, email_address, status, FNAME, LNAME, CITY, PROVINCE, ZIP_CODE, YEAR, MAKE, MODEL, count(*) AS c FROM segment_rows GROUP BY ALL
),
stats AS (SELECT segment_id, sum(c) AS n_rows, count(*) AS n_distinct FROM copies GROUP BY segment_id),
pairs AS (
  SELECT x.segment_id AS seg_a, y.segment_id AS seg_b, x.n_rows, x.n_distinct
  FROM stats x JOIN stats y ON x.segment_id < y.segment_id AND x.n_rows = y.n_rows AND x.n_distinct = y.n_distinct
  WHERE x.n_rows > 0
),
matched AS (
  SELECT p.seg_a, p.seg_b, count(*) AS m
  FROM pairs p JOIN copies ca ON ca.segment_id = p.seg_a
  JOIN copies cb ON cb.segment_id = p.seg_b AND ca.c = cb.c AND ca.email_address IS NOT DISTINCT FROM cb.email_address AND ca.status IS NOT DISTINCT FROM cb.status AND ca.FNAME IS NOT DISTINCT FROM cb.FNAME AND ca.LNAME IS NOT DISTINCT FROM cb.LNAME AND ca.CITY IS NOT DISTINCT FROM cb.CITY AND ca.PROVINCE IS NOT DISTINCT FROM cb.PROVINCE AND ca.ZIP_CODE IS NOT DISTINCT FROM cb.ZIP_CODE AND ca.YEAR IS NOT DISTINCT FROM cb.YEAR AND ca.MAKE IS NOT DISTINCT FROM cb.MAKE AND ca.MODEL IS NOT DISTINCT FROM cb.MODEL
  GROUP BY p.seg_a, p.seg_b
)
SELECT CAST(p.seg_a AS BIGINT) AS seg_a, CAST(p.seg_b AS BIGINT) AS seg_b, CAST(p.n_rows AS BIGINT) AS n_rows
FROM pairs p JOIN matched m USING (seg_a, seg_b) WHERE m.m = p.n_distinct
