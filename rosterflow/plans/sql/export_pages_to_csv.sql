WITH m AS (SELECT (CASE WHEN regexp_full_match(regexp_replace(segment_id, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(segment_id, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS BIGINT) END) AS sid, segment_name FROM manifest),
planned AS (SELECT DISTINCT s.segment_id, s.name, s.member_count AS n FROM m JOIN segments s ON s.segment_id = m.sid AND s.name = m.segment_name WHERE s.member_count > 0),
copies AS (SELECT * FROM member_pages QUALIFY rank() OVER (PARTITION BY segment_id, page_no ORDER BY landed_at DESC) = 1),
sized AS (
  SELECT p.*, coalesce((SELECT max(page_count) FROM copies c WHERE c.segment_id = p.segment_id),
    CASE WHEN n < 200 THEN 50 WHEN n > 200 AND n < 600 THEN 100 WHEN n > 600 AND n < 800 THEN 150 WHEN n > 800 AND n < 1000 THEN 200 ELSE 500 END) AS s
  FROM planned p
),
pages AS (SELECT *, unnest(range(1, (n + s - 1) // s + 1)) AS k FROM sized),
judged AS (
  SELECT p.segment_id, k, count(c.segment_id) AS landed,
         count(*) FILTER (c.page_count = s AND c.page_offset = (k - 1) * s
                          AND greatest(0, least(len(c.members), n - c.page_offset)) = least(s, n - (k - 1) * s)) AS whole
  FROM pages p LEFT JOIN copies c ON c.segment_id = p.segment_id AND c.page_no = k GROUP BY ALL
)
SELECT p.segment_id, CAST(k AS BIGINT) AS page_no, regexp_replace(name, '[\s\p{Z}\x{0B}\x{85}]', '', 'g') || '-part-' || k || '.csv' AS part_file,
       CAST((k - 1) * s AS BIGINT) AS page_offset, CAST(least(s, n - (k - 1) * s) AS BIGINT) AS page_rows,
       CASE WHEN landed = 0 THEN 'missing' WHEN whole > 0 THEN 'done' ELSE 'redo' END AS state
FROM pages p JOIN judged USING (segment_id, k)
