WITH listed AS (
  SELECT segment_id, min(pos) AS first_pos FROM (SELECT (CASE WHEN regexp_full_match(regexp_replace(segment_id, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(segment_id, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS BIGINT) END) AS segment_id, pos FROM manifest)
  WHERE segment_id IS NOT NULL GROUP BY segment_id
)
SELECT CAST(row_number() OVER (ORDER BY s.member_count, l.first_pos, s.segment_id) - 1 AS BIGINT) AS idx,
       CAST(s.segment_id AS BIGINT) AS segment_id, s.name, CAST(s.member_count AS BIGINT) AS member_count
FROM listed l JOIN segments s USING (segment_id)
