SELECT CAST(m.pos AS BIGINT) AS pos, m.sid AS segment_id, m.segment_name, s.name AS catalog_name,
       CASE WHEN s.name IS NULL THEN 'unknown_id'
            WHEN m.segment_name IS NULL OR m.segment_name <> s.name THEN 'name_mismatch' ELSE 'ok' END AS "check"
FROM (SELECT pos, (CASE WHEN regexp_full_match(regexp_replace(segment_id, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(segment_id, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS BIGINT) END) AS sid, segment_name FROM manifest) m
LEFT JOIN segments s ON s.segment_id = m.sid
