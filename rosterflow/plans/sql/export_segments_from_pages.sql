WITH latest AS (
  SELECT * FROM (
    SELECT p.*, row_number() OVER (PARTITION BY segment_id, page_no ORDER BY landed_at DESC) AS k,
           count(DISTINCT landed_at) OVER (PARTITION BY segment_id, page_no) AS copies
    FROM member_pages p
  ) WHERE k = 1
),
summary AS (
  SELECT l.segment_id, l.page_no, l.page_offset, l.page_count, l.copies, s.member_count AS n,
         greatest(0, least(len(l.members), s.member_count - l.page_offset)) AS kept
  FROM latest l JOIN segments s USING (segment_id)
),
stats AS (SELECT segment_id, any_value(n) AS n, count(DISTINCT page_count) AS sizes, max(page_count) AS s FROM summary GROUP BY segment_id),
checked AS (
  SELECT x.segment_id, st.n, st.sizes, (st.n + st.s - 1) // st.s AS expected,
         count(*) FILTER (WHERE x.page_no BETWEEN 1 AND (st.n + st.s - 1) // st.s AND x.page_offset = (x.page_no - 1) * st.s
                          AND x.kept = least(st.s, st.n - (x.page_no - 1) * st.s)) AS good
  FROM summary x JOIN stats st USING (segment_id) GROUP BY ALL
),
complete AS (SELECT segment_id FROM checked WHERE n > 0 AND sizes = 1 AND good = expected),
e AS (
  SELECT l.segment_id, l.page_offset, s.member_count, unnest(range(0, len(l.members))) AS i, unnest(l.members) AS m
  FROM latest l JOIN segments s USING (segment_id) WHERE l.segment_id IN (SELECT segment_id FROM complete)
)
SELECT CAST(segment_id AS BIGINT) AS segment_id, CAST(page_offset + i AS BIGINT) AS position,
       m.email_address AS email_address, m.status AS status, nullif(m.merge_fields['FNAME'], '') AS FNAME, nullif(m.merge_fields['LNAME'], '') AS LNAME, nullif(m.merge_fields['CITY'], '') AS CITY, nullif(m.merge_fields['PROVINCE'], '') AS PROVINCE, nullif(m.merge_fields['ZIP_CODE'], '') AS ZIP_CODE, nullif(m.merge_fields['YEAR'], '') AS YEAR, nullif(m.merge_fields['MAKE'], '') AS MAKE, nullif(m.merge_fields['MODEL'], '') AS MODEL
FROM e WHERE page_offset + i < member_count
