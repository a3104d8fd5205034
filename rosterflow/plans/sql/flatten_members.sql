WITH e AS (
  SELECT segment_id, page_no, landed_at, unnest(range(0, len(members))) AS i, unnest(members) AS m FROM member_pages
)
SELECT CAST(segment_id AS BIGINT) AS segment_id, CAST(page_no AS BIGINT) AS page_no, landed_at, CAST(i AS BIGINT) AS member_index,
       m.email_address AS email_address, m.status AS status, m.merge_fields['FNAME'] AS FNAME, m.merge_fields['LNAME'] AS LNAME, m.merge_fields['CITY'] AS CITY, m.merge_fields['PROVINCE'] AS PROVINCE, m.merge_fields['ZIP_CODE'] AS ZIP_CODE, m.merge_fields['YEAR'] AS YEAR, m.merge_fields['MAKE'] AS MAKE, m.merge_fields['MODEL'] AS MODEL
FROM e
