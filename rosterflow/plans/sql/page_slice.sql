WITH r AS (
  SELECT email_address, status, FNAME, LNAME, CITY, PROVINCE, ZIP_CODE, YEAR, MAKE, MODEL, row_number() OVER (ORDER BY email_address ASC NULLS FIRST, status ASC NULLS FIRST, FNAME ASC NULLS FIRST, LNAME ASC NULLS FIRST, CITY ASC NULLS FIRST, PROVINCE ASC NULLS FIRST, ZIP_CODE ASC NULLS FIRST, YEAR ASC NULLS FIRST, MAKE ASC NULLS FIRST, MODEL ASC NULLS FIRST) - 1 AS place FROM segment_rows WHERE segment_id = 7000000000001
)
SELECT CAST(place AS BIGINT) AS place, email_address, status, FNAME, LNAME, CITY, PROVINCE, ZIP_CODE, YEAR, MAKE, MODEL FROM r WHERE place >= 100 AND place < 150
