WITH m AS (SELECT (CASE WHEN regexp_full_match(regexp_replace(segment_id, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(segment_id, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS BIGINT) END) AS sid, segment_name FROM manifest),
ok AS (SELECT DISTINCT s.segment_id, s.member_count AS n FROM m JOIN segments s ON s.segment_id = m.sid AND s.name = m.segment_name
       WHERE s.member_count > 0),
sz AS (SELECT segment_id, n, (CASE WHEN n < 200 THEN 50 WHEN n > 200 AND n < 600 THEN 100 WHEN n > 600 AND n < 800 THEN 150 WHEN n > 800 AND n < 1000 THEN 200 ELSE 500 END) AS size FROM ok),
p AS (SELECT segment_id, n, size, (n + size - 1) // size AS n_pages, unnest(range(0, n, size)) AS off FROM sz)
SELECT CAST(segment_id AS BIGINT) AS segment_id, CAST(off // size + 1 AS BIGINT) AS page_no, CAST(off AS BIGINT) AS page_offset,
       CAST(least(size, n - off) AS BIGINT) AS page_rows, CAST(size AS BIGINT) AS page_size, CAST(n_pages AS BIGINT) AS n_pages,
       CAST(n AS BIGINT) AS member_count
FROM p
