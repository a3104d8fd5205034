WITH fit AS (SELECT segment_id, min(pos) AS first_pos
  FROM (SELECT (CASE WHEN regexp_full_match(regexp_replace(segment_id, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(segment_id, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS BIGINT) END) AS segment_id, pos FROM manifest WHERE kind = 'fitment')
  WHERE segment_id IS NOT NULL GROUP BY segment_id)
SELECT 'all_fitments_merged' AS segment_name, CAST(segment_id AS BIGINT) AS source_segment_id, email_address, status, FNAME, LNAME, CITY, PROVINCE, ZIP_CODE, YEAR, MAKE, MODEL
FROM segment_rows WHERE segment_id IN (SELECT segment_id FROM fit)
