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
stats AS (
  SELECT segment_id, any_value(n) AS n, max(page_count) AS s, count(*) FILTER (WHERE copies > 1) AS relanded
  FROM summary GROUP BY segment_id
),
st AS (SELECT *, CASE WHEN n > 0 THEN (n + s - 1) // s ELSE 0 END AS expected FROM stats),
expected AS (SELECT segment_id, unnest(range(1, expected + 1)) AS page_no FROM st),
missing AS (
  SELECT e.segment_id, list(e.page_no ORDER BY e.page_no) AS pages FROM expected e
  WHERE NOT EXISTS (SELECT 1 FROM summary x WHERE x.segment_id = e.segment_id AND x.page_no = e.page_no)
  GROUP BY e.segment_id
),
inrange AS (
  SELECT x.segment_id, x.page_no, x.kept, st.n, st.s FROM summary x JOIN st USING (segment_id)
  WHERE x.page_no BETWEEN 1 AND st.expected
),
landed AS (
  SELECT segment_id, count(*) AS landed,
         list(page_no ORDER BY page_no) FILTER (WHERE kept < least(s, n - (page_no - 1) * s)) AS short
  FROM inrange GROUP BY segment_id
)
SELECT CAST(st.segment_id AS BIGINT) AS segment_id, CAST(st.n AS BIGINT) AS member_count, CAST(st.s AS BIGINT) AS page_size,
       CAST(st.expected AS BIGINT) AS expected_pages, CAST(coalesce(l.landed, 0) AS BIGINT) AS landed_pages,
       CAST(coalesce(m.pages, []) AS BIGINT[]) AS missing_pages, CAST(coalesce(l.short, []) AS BIGINT[]) AS short_pages,
       CAST(st.relanded AS BIGINT) AS relanded_pages,
       len(coalesce(m.pages, [])) = 0 AND len(coalesce(l.short, [])) = 0 AND st.n > 0 AS complete
FROM st LEFT JOIN landed l USING (segment_id) LEFT JOIN missing m USING (segment_id)
