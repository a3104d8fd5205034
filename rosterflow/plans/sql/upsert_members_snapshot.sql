WITH l AS (SELECT list_id AS id FROM segments WHERE segment_id = 7000000000001),
keyed AS (SELECT *, coalesce(member_id, md5(lower(email_address))) AS mid FROM audience_members WHERE list_id = (SELECT id FROM l)),
current AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY list_id, mid ORDER BY last_changed DESC, status DESC, email_address DESC) AS k
    FROM keyed
  ) WHERE k = 1
),
inc AS (
  SELECT *, md5(lower(email_address)) AS mid,
         row_number() OVER (PARTITION BY md5(lower(email_address)) ORDER BY email_address ASC NULLS FIRST, status ASC NULLS FIRST, FNAME ASC NULLS FIRST, LNAME ASC NULLS FIRST, CITY ASC NULLS FIRST, PROVINCE ASC NULLS FIRST, ZIP_CODE ASC NULLS FIRST, YEAR ASC NULLS FIRST, MAKE ASC NULLS FIRST, MODEL ASC NULLS FIRST) AS k
  FROM segment_rows WHERE segment_id = 7000000000001
)
SELECT list_id, mid AS member_id, email_address, status, 'existing' AS source FROM current
UNION ALL
SELECT (SELECT id FROM l), mid, email_address, status,
       CASE WHEN k = 1 AND mid NOT IN (SELECT mid FROM current) THEN 'added' ELSE 'rejected' END
FROM inc
