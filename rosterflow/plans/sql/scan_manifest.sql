SELECT CAST(pos AS BIGINT) AS pos, CAST(row_number() OVER (ORDER BY pos) AS BIGINT) AS rank,
       (CASE WHEN regexp_full_match(regexp_replace(segment_id, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(segment_id, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS BIGINT) END) AS segment_id, segment_id AS segment_id_text, segment_name, list_name, kind
FROM manifest
