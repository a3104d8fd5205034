WITH fit AS (SELECT segment_id, min(pos) AS first_pos
  FROM (SELECT (CASE WHEN regexp_full_match(regexp_replace(segment_id, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(segment_id, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS BIGINT) END) AS segment_id, pos FROM manifest WHERE kind = 'fitment')
  WHERE segment_id IS NOT NULL GROUP BY segment_id),
listed AS (SELECT * FROM (SELECT segment_id, min(pos) AS first_pos
  FROM (SELECT (CASE WHEN regexp_full_match(regexp_replace(segment_id, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(segment_id, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS BIGINT) END) AS segment_id, pos FROM manifest WHERE kind = 'segment')
  WHERE segment_id IS NOT NULL GROUP BY segment_id) WHERE segment_id NOT IN (SELECT segment_id FROM fit)),
line_sizes AS (SELECT segment_id, count(*) AS n_rows, sum((strlen(coalesce(email_address, '')) + CASE WHEN regexp_matches(coalesce(email_address, ''), '[,"\r\n]') THEN 2 + length(coalesce(email_address, '')) - length(replace(coalesce(email_address, ''), '"', '')) ELSE 0 END) + (strlen(coalesce(status, '')) + CASE WHEN regexp_matches(coalesce(status, ''), '[,"\r\n]') THEN 2 + length(coalesce(status, '')) - length(replace(coalesce(status, ''), '"', '')) ELSE 0 END) + (strlen(coalesce(FNAME, '')) + CASE WHEN regexp_matches(coalesce(FNAME, ''), '[,"\r\n]') THEN 2 + length(coalesce(FNAME, '')) - length(replace(coalesce(FNAME, ''), '"', '')) ELSE 0 END) + (strlen(coalesce(LNAME, '')) + CASE WHEN regexp_matches(coalesce(LNAME, ''), '[,"\r\n]') THEN 2 + length(coalesce(LNAME, '')) - length(replace(coalesce(LNAME, ''), '"', '')) ELSE 0 END) + (strlen(coalesce(CITY, '')) + CASE WHEN regexp_matches(coalesce(CITY, ''), '[,"\r\n]') THEN 2 + length(coalesce(CITY, '')) - length(replace(coalesce(CITY, ''), '"', '')) ELSE 0 END) + (strlen(coalesce(PROVINCE, '')) + CASE WHEN regexp_matches(coalesce(PROVINCE, ''), '[,"\r\n]') THEN 2 + length(coalesce(PROVINCE, '')) - length(replace(coalesce(PROVINCE, ''), '"', '')) ELSE 0 END) + (strlen(coalesce(ZIP_CODE, '')) + CASE WHEN regexp_matches(coalesce(ZIP_CODE, ''), '[,"\r\n]') THEN 2 + length(coalesce(ZIP_CODE, '')) - length(replace(coalesce(ZIP_CODE, ''), '"', '')) ELSE 0 END) + (strlen(coalesce(YEAR, '')) + CASE WHEN regexp_matches(coalesce(YEAR, ''), '[,"\r\n]') THEN 2 + length(coalesce(YEAR, '')) - length(replace(coalesce(YEAR, ''), '"', '')) ELSE 0 END) + (strlen(coalesce(MAKE, '')) + CASE WHEN regexp_matches(coalesce(MAKE, ''), '[,"\r\n]') THEN 2 + length(coalesce(MAKE, '')) - length(replace(coalesce(MAKE, ''), '"', '')) ELSE 0 END) + (strlen(coalesce(MODEL, '')) + CASE WHEN regexp_matches(coalesce(MODEL, ''), '[,"\r\n]') THEN 2 + length(coalesce(MODEL, '')) - length(replace(coalesce(MODEL, ''), '"', '')) ELSE 0 END) + 10) AS line_bytes FROM segment_rows GROUP BY segment_id),
prio AS (
  SELECT l.segment_id, 1 + row_number() OVER (ORDER BY 72 + coalesce(s.line_bytes, 0) DESC, l.first_pos, l.segment_id) AS priority
  FROM listed l LEFT JOIN line_sizes s USING (segment_id)
),
norm AS (
  SELECT CAST(NULL AS BIGINT) AS segment_id, 1 AS priority, email_address, status, FNAME, LNAME, CITY, PROVINCE, ZIP_CODE,
         coalesce(CASE WHEN regexp_full_match(regexp_replace(YEAR, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trunc(CAST(regexp_replace(YEAR, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS DOUBLE)) AS INTEGER) END, 9999) AS YEAR, MAKE, MODEL
  FROM segment_rows WHERE segment_id IN (SELECT segment_id FROM fit)
  UNION ALL
  SELECT r.segment_id, p.priority, email_address, status, FNAME, LNAME, CITY, PROVINCE, ZIP_CODE,
         coalesce(CASE WHEN regexp_full_match(regexp_replace(YEAR, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trunc(CAST(regexp_replace(YEAR, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS DOUBLE)) AS INTEGER) END, 9999) AS YEAR, MAKE, MODEL
  FROM segment_rows r JOIN prio p USING (segment_id)
),
kept AS (
  SELECT n.* FROM norm n
  WHERE NOT EXISTS (SELECT 1 FROM norm m WHERE m.priority < n.priority AND m.email_address IS NOT DISTINCT FROM n.email_address AND m.status IS NOT DISTINCT FROM n.status AND m.FNAME IS NOT DISTINCT FROM n.FNAME AND m.LNAME IS NOT DISTINCT FROM n.LNAME AND m.CITY IS NOT DISTINCT FROM n.CITY AND m.PROVINCE IS NOT DISTINCT FROM n.PROVINCE AND m.ZIP_CODE IS NOT DISTINCT FROM n.ZIP_CODE AND m.YEAR IS NOT DISTINCT FROM n.YEAR AND m.MAKE IS NOT DISTINCT FROM n.MAKE AND m.MODEL IS NOT DISTINCT FROM n.MODEL)
)
SELECT CAST(segment_id AS BIGINT) AS segment_id, CAST(priority AS BIGINT) AS priority, email_address, status, FNAME, LNAME, CITY, PROVINCE, ZIP_CODE, YEAR, MAKE, MODEL FROM kept
