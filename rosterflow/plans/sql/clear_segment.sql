SELECT CAST(segment_id AS BIGINT) AS segment_id, email_address, status, FNAME, LNAME, CITY, PROVINCE, ZIP_CODE, YEAR, MAKE, MODEL FROM segment_rows WHERE segment_id <> 7000000000001
