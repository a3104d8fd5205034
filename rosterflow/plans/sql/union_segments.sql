WITH listings AS (
  SELECT pos, (CASE WHEN regexp_full_match(regexp_replace(segment_id, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(segment_id, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS BIGINT) END) AS segment_id FROM manifest WHERE kind = 'segment'
)
SELECT CAST(l.pos AS BIGINT) AS pos, CAST(r.segment_id AS BIGINT) AS segment_id, r.email_address, r.status, r.FNAME, r.LNAME, r.CITY, r.PROVINCE, r.ZIP_CODE, r.YEAR, r.MAKE, r.MODEL
FROM segment_rows r JOIN listings l ON l.segment_id = r.segment_id
