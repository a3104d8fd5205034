WITH counts AS (SELECT segment_id, count(*) AS n FROM segment_rows GROUP BY segment_id),
ranked AS (SELECT segment_id, row_number() OVER (ORDER BY n DESC, segment_id) AS k FROM counts),
a AS (SELECT * FROM segment_rows WHERE segment_id = (SELECT segment_id FROM ranked WHERE k = 1)),
b AS (SELECT * FROM segment_rows WHERE segment_id = (SELECT segment_id FROM ranked WHERE k = 2))
SELECT 'both' AS side, a.email_address, a.status, a.FNAME, a.LNAME, a.CITY, a.PROVINCE, a.ZIP_CODE, a.YEAR, a.MAKE, a.MODEL FROM a JOIN b ON a.email_address IS NOT DISTINCT FROM b.email_address AND a.status IS NOT DISTINCT FROM b.status AND a.FNAME IS NOT DISTINCT FROM b.FNAME AND a.LNAME IS NOT DISTINCT FROM b.LNAME AND a.CITY IS NOT DISTINCT FROM b.CITY AND a.PROVINCE IS NOT DISTINCT FROM b.PROVINCE AND a.ZIP_CODE IS NOT DISTINCT FROM b.ZIP_CODE AND a.YEAR IS NOT DISTINCT FROM b.YEAR AND a.MAKE IS NOT DISTINCT FROM b.MAKE AND a.MODEL IS NOT DISTINCT FROM b.MODEL
UNION ALL
SELECT 'left_only', a.email_address, a.status, a.FNAME, a.LNAME, a.CITY, a.PROVINCE, a.ZIP_CODE, a.YEAR, a.MAKE, a.MODEL FROM a WHERE NOT EXISTS (SELECT 1 FROM b WHERE a.email_address IS NOT DISTINCT FROM b.email_address AND a.status IS NOT DISTINCT FROM b.status AND a.FNAME IS NOT DISTINCT FROM b.FNAME AND a.LNAME IS NOT DISTINCT FROM b.LNAME AND a.CITY IS NOT DISTINCT FROM b.CITY AND a.PROVINCE IS NOT DISTINCT FROM b.PROVINCE AND a.ZIP_CODE IS NOT DISTINCT FROM b.ZIP_CODE AND a.YEAR IS NOT DISTINCT FROM b.YEAR AND a.MAKE IS NOT DISTINCT FROM b.MAKE AND a.MODEL IS NOT DISTINCT FROM b.MODEL)
UNION ALL
SELECT 'right_only', b.email_address, b.status, b.FNAME, b.LNAME, b.CITY, b.PROVINCE, b.ZIP_CODE, b.YEAR, b.MAKE, b.MODEL FROM b WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.email_address IS NOT DISTINCT FROM b.email_address AND a.status IS NOT DISTINCT FROM b.status AND a.FNAME IS NOT DISTINCT FROM b.FNAME AND a.LNAME IS NOT DISTINCT FROM b.LNAME AND a.CITY IS NOT DISTINCT FROM b.CITY AND a.PROVINCE IS NOT DISTINCT FROM b.PROVINCE AND a.ZIP_CODE IS NOT DISTINCT FROM b.ZIP_CODE AND a.YEAR IS NOT DISTINCT FROM b.YEAR AND a.MAKE IS NOT DISTINCT FROM b.MAKE AND a.MODEL IS NOT DISTINCT FROM b.MODEL)
