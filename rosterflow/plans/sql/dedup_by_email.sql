WITH listed AS (SELECT segment_id, min(pos) AS first_pos
  FROM (SELECT (CASE WHEN regexp_full_match(regexp_replace(segment_id, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(segment_id, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS BIGINT) END) AS segment_id, pos FROM manifest WHERE kind = 'segment')
  WHERE segment_id IS NOT NULL GROUP BY segment_id),
line_sizes AS (SELECT segment_id, count(*) AS n_rows, sum((strlen(coalesce(email_address, '')) + CASE WHEN regexp_matches(coalesce(email_address, ''), '[,"\r\n]') THEN 2 + length(coalesce(email_address, '')) - length(replace(coalesce(email_address, ''), '"', '')) ELSE 0 END) + (strlen(coalesce(status, '')) + CASE WHEN regexp_matches(coalesce(status, ''), '[,"\r\n]') THEN 2 + length(coalesce(status, '')) - length(replace(coalesce(status, ''), '"', '')) ELSE 0 END) + (strlen(coalesce(FNAME, '')) + CASE WHEN regexp_matches(coalesce(FNAME, ''), '[,"\r\n]') THEN 2 + length(coalesce(FNAME, '')) - length(replace(coalesce(FNAME, ''), '"', '')) ELSE 0 END) + (strlen(coalesce(LNAME, '')) + CASE WHEN regexp_matches(coalesce(LNAME, ''), '[,"\r\n]') THEN 2 + length(coalesce(LNAME, '')) - length(replace(coalesce(LNAME, ''), '"', '')) ELSE 0 END) + (strlen(coalesce(CITY, '')) + CASE WHEN regexp_matches(coalesce(CITY, ''), '[,"\r\n]') THEN 2 + length(coalesce(CITY, '')) - length(replace(coalesce(CITY, ''), '"', '')) ELSE 0 END) + (strlen(coalesce(PROVINCE, '')) + CASE WHEN regexp_matches(coalesce(PROVINCE, ''), '[,"\r\n]') THEN 2 + length(coalesce(PROVINCE, '')) - length(replace(coalesce(PROVINCE, ''), '"', '')) ELSE 0 END) + (strlen(coalesce(ZIP_CODE, '')) + CASE WHEN regexp_matches(coalesce(ZIP_CODE, ''), '[,"\r\n]') THEN 2 + length(coalesce(ZIP_CODE, '')) - length(replace(coalesce(ZIP_CODE, ''), '"', '')) ELSE 0 END) + (strlen(coalesce(YEAR, '')) + CASE WHEN regexp_matches(coalesce(YEAR, ''), '[,"\r\n]') THEN 2 + length(coalesce(YEAR, '')) - length(replace(coalesce(YEAR, ''), '"', '')) ELSE 0 END) + (strlen(coalesce(MAKE, '')) + CASE WHEN regexp_matches(coalesce(MAKE, ''), '[,"\r\n]') THEN 2 + length(coalesce(MAKE, '')) - length(replace(coalesce(MAKE, ''), '"', '')) ELSE 0 END) + (strlen(coalesce(MODEL, '')) + CASE WHEN regexp_matches(coalesce(MODEL, ''), '[,"\r\n]') THEN 2 + length(coalesce(MODEL, '')) - length(replace(coalesce(MODEL, ''), '"', '')) ELSE 0 END) + 10) AS line_bytes FROM segment_rows GROUP BY segment_id),
prio AS (
  SELECT l.segment_id, l.first_pos, coalesce(s.n_rows, 0) AS n_rows, 72 + coalesce(s.line_bytes, 0) AS size_bytes,
         row_number() OVER (ORDER BY 72 + coalesce(s.line_bytes, 0) DESC, l.first_pos, l.segment_id) AS priority
  FROM listed l LEFT JOIN line_sizes s USING (segment_id)
),
keyed AS (
  SELECT r.segment_id, p.priority, lower(regexp_replace(r.email_address, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g')) AS k, r.email_address, r.status, r.FNAME, r.LNAME, r.CITY, r.PROVINCE, r.ZIP_CODE, r.YEAR, r.MAKE, r.MODEL
  FROM segment_rows r JOIN prio p USING (segment_id)
)
SELECT CAST(n.segment_id AS BIGINT) AS segment_id, CAST(n.priority AS BIGINT) AS priority, n.email_address, n.status, n.FNAME, n.LNAME, n.CITY, n.PROVINCE, n.ZIP_CODE, n.YEAR, n.MAKE, n.MODEL
FROM keyed n
WHERE NOT EXISTS (SELECT 1 FROM keyed m WHERE m.priority < n.priority AND m.k IS NOT DISTINCT FROM n.k)
