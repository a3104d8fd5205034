WITH d AS (SELECT DISTINCT segment_id, email_address, status, FNAME, LNAME, CITY, PROVINCE, ZIP_CODE, YEAR, MAKE, MODEL FROM segment_rows),
sizes AS (SELECT segment_id, count(*) AS n FROM d GROUP BY segment_id)
SELECT CAST(x.segment_id AS BIGINT) AS seg_a, CAST(y.segment_id AS BIGINT) AS seg_b, CAST(count(*) AS BIGINT) AS shared_rows,
       CAST(any_value(sa.n) AS BIGINT) AS distinct_a, CAST(any_value(sb.n) AS BIGINT) AS distinct_b
FROM d x JOIN d y ON x.segment_id < y.segment_id AND x.email_address IS NOT DISTINCT FROM y.email_address AND x.status IS NOT DISTINCT FROM y.status AND x.FNAME IS NOT DISTINCT FROM y.FNAME AND x.LNAME IS NOT DISTINCT FROM y.LNAME AND x.CITY IS NOT DISTINCT FROM y.CITY AND x.PROVINCE IS NOT DISTINCT FROM y.PROVINCE AND x.ZIP_CODE IS NOT DISTINCT FROM y.ZIP_CODE AND x.YEAR IS NOT DISTINCT FROM y.YEAR AND x.MAKE IS NOT DISTINCT FROM y.MAKE AND x.MODEL IS NOT DISTINCT FROM y.MODEL
JOIN sizes sa ON sa.segment_id = x.segment_id JOIN sizes sb ON sb.segment_id = y.segment_id
GROUP BY x.segment_id, y.segment_id
