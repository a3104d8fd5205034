WITH lines AS (
  SELECT row_number() OVER (ORDER BY line_no) AS k, split_part(line, ' ', 1) AS list_id,
         substr(line, instr(line, ' ') + 2) AS list_name
  FROM audience_registry WHERE NOT starts_with(line, '#')
),
rows_ AS (
  SELECT row_number() OVER (ORDER BY pos) AS k, pos, (CASE WHEN regexp_full_match(regexp_replace(segment_id, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(segment_id, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS BIGINT) END) AS segment_id FROM manifest WHERE kind = 'segment'
),
routes AS (SELECT r.pos, r.segment_id, l.list_id, l.list_name FROM rows_ r JOIN lines l USING (k))
SELECT CAST(pos AS BIGINT) AS pos, segment_id, list_id, list_name FROM routes
