WITH r AS (
  SELECT segment_id, email_address, status, FNAME, LNAME, CITY, PROVINCE, ZIP_CODE, YEAR, MAKE, MODEL, row_number() OVER (PARTITION BY segment_id ORDER BY email_address ASC NULLS FIRST, status ASC NULLS FIRST, FNAME ASC NULLS FIRST, LNAME ASC NULLS FIRST, CITY ASC NULLS FIRST, PROVINCE ASC NULLS FIRST, ZIP_CODE ASC NULLS FIRST, YEAR ASC NULLS FIRST, MAKE ASC NULLS FIRST, MODEL ASC NULLS FIRST) AS r,
         count(*) OVER (PARTITION BY segment_id) AS n
  FROM segment_rows
),
p AS (SELECT *, (CASE WHEN n < 200 THEN 50 WHEN n > 200 AND n < 600 THEN 100 WHEN n > 600 AND n < 800 THEN 150 WHEN n > 800 AND n < 1000 THEN 200 ELSE 500 END) AS sz FROM r)
SELECT CAST(segment_id AS BIGINT) AS segment_id, CAST((r - 1) // sz + 1 AS BIGINT) AS page_no,
       CAST(r - ((r - 1) // sz) * sz AS BIGINT) AS row_in_page, email_address, status, FNAME, LNAME, CITY, PROVINCE, ZIP_CODE, YEAR, MAKE, MODEL
FROM p
