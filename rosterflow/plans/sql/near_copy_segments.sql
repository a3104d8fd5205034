WITH d AS (
  SELECT DISTINCT segment_id, lower(regexp_replace(email_address, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g')) AS k FROM segment_rows WHERE email_address IS NOT NULL
),
sizes AS (SELECT segment_id, count(*) AS n FROM d GROUP BY segment_id),
shared AS (
  SELECT x.segment_id AS seg_a, y.segment_id AS seg_b, count(*) AS s
  FROM d x JOIN d y ON x.segment_id < y.segment_id AND x.k = y.k GROUP BY ALL
)
SELECT CAST(seg_a AS BIGINT) AS seg_a, CAST(seg_b AS BIGINT) AS seg_b,
       CAST(s AS DOUBLE) / (sa.n + sb.n - s) AS jaccard
FROM shared JOIN sizes sa ON sa.segment_id = seg_a JOIN sizes sb ON sb.segment_id = seg_b
WHERE CAST(s AS DOUBLE) / (sa.n + sb.n - s) >= 0.9
