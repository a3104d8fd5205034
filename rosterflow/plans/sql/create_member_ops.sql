SELECT s.list_id, CAST(r.segment_id AS BIGINT) AS segment_id, 'POST' AS method,
       '/lists/' || s.list_id || '/members' AS path, CAST(to_json({'email_address': coalesce(r.email_address, ''), 'status': coalesce(r.status, ''), 'merge_fields': {'FNAME': coalesce(CAST(r.FNAME AS VARCHAR), ''), 'LNAME': coalesce(CAST(r.LNAME AS VARCHAR), ''), 'CITY': coalesce(CAST(r.CITY AS VARCHAR), ''), 'PROVINCE': coalesce(CAST(r.PROVINCE AS VARCHAR), ''), 'ZIP_CODE': coalesce(CAST(r.ZIP_CODE AS VARCHAR), ''), 'YEAR': coalesce(CAST(r.YEAR AS VARCHAR), ''), 'MAKE': coalesce(CAST(r.MAKE AS VARCHAR), ''), 'MODEL': coalesce(CAST(r.MODEL AS VARCHAR), '')}}) AS VARCHAR) AS body
FROM segment_rows r JOIN segments s USING (segment_id)
