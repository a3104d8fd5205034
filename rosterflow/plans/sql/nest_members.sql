SELECT CAST(r.segment_id AS BIGINT) AS segment_id, r.email_address, r.status, CAST(to_json({'FNAME': coalesce(r.FNAME, ''), 'LNAME': coalesce(r.LNAME, ''), 'CITY': coalesce(r.CITY, ''), 'PROVINCE': coalesce(r.PROVINCE, ''), 'ZIP_CODE': coalesce(r.ZIP_CODE, ''), 'YEAR': coalesce(r.YEAR, ''), 'MAKE': coalesce(r.MAKE, ''), 'MODEL': coalesce(r.MODEL, '')}) AS VARCHAR) AS merge_fields_json
FROM segment_rows r
