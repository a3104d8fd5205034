WITH latest AS (
  SELECT * FROM (
    SELECT p.*, row_number() OVER (PARTITION BY segment_id, page_no ORDER BY landed_at DESC) AS k,
           count(DISTINCT landed_at) OVER (PARTITION BY segment_id, page_no) AS copies
    FROM member_pages p
  ) WHERE k = 1
),
e AS (
  SELECT l.segment_id, l.page_no, l.page_offset, l.landed_at, s.member_count,
         unnest(range(0, len(l.members))) AS i, unnest(l.members) AS m
  FROM latest l JOIN segments s USING (segment_id)
),
kept AS (SELECT *, page_offset + i AS position FROM e WHERE page_offset + i < member_count)
SELECT CAST(segment_id AS BIGINT) AS segment_id, CAST(page_no AS BIGINT) AS page_no, CAST(position AS BIGINT) AS position,
       landed_at, m.email_address AS email_address, m.status AS status, nullif(m.merge_fields['FNAME'], '') AS FNAME, nullif(m.merge_fields['LNAME'], '') AS LNAME, nullif(m.merge_fields['CITY'], '') AS CITY, nullif(m.merge_fields['PROVINCE'], '') AS PROVINCE, nullif(m.merge_fields['ZIP_CODE'], '') AS ZIP_CODE, nullif(m.merge_fields['YEAR'], '') AS YEAR, nullif(m.merge_fields['MAKE'], '') AS MAKE, nullif(m.merge_fields['MODEL'], '') AS MODEL
FROM kept
