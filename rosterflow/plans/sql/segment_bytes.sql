WITH line_sizes AS (SELECT segment_id, count(*) AS n_rows, sum((strlen(coalesce(email_address, '')) + CASE WHEN regexp_matches(coalesce(email_address, ''), '[,"\r\n]') THEN 2 + length(coalesce(email_address, '')) - length(replace(coalesce(email_address, ''), '"', '')) ELSE 0 END) + (strlen(coalesce(status, '')) + CASE WHEN regexp_matches(coalesce(status, ''), '[,"\r\n]') THEN 2 + length(coalesce(status, '')) - length(replace(coalesce(status, ''), '"', '')) ELSE 0 END) + (strlen(coalesce(FNAME, '')) + CASE WHEN regexp_matches(coalesce(FNAME, ''), '[,"\r\n]') THEN 2 + length(coalesce(FNAME, '')) - length(replace(coalesce(FNAME, ''), '"', '')) ELSE 0 END) + (strlen(coalesce(LNAME, '')) + CASE WHEN regexp_matches(coalesce(LNAME, ''), '[,"\r\n]') THEN 2 + length(coalesce(LNAME, '')) - length(replace(coalesce(LNAME, ''), '"', '')) ELSE 0 END) + (strlen(coalesce(CITY, '')) + CASE WHEN regexp_matches(coalesce(CITY, ''), '[,"\r\n]') THEN 2 + length(coalesce(CITY, '')) - length(replace(coalesce(CITY, ''), '"', '')) ELSE 0 END) + (strlen(coalesce(PROVINCE, '')) + CASE WHEN regexp_matches(coalesce(PROVINCE, ''), '[,"\r\n]') THEN 2 + length(coalesce(PROVINCE, '')) - length(replace(coalesce(PROVINCE, ''), '"', '')) ELSE 0 END) + (strlen(coalesce(ZIP_CODE, '')) + CASE WHEN regexp_matches(coalesce(ZIP_CODE, ''), '[,"\r\n]') THEN 2 + length(coalesce(ZIP_CODE, '')) - length(replace(coalesce(ZIP_CODE, ''), '"', '')) ELSE 0 END) + (strlen(coalesce(YEAR, '')) + CASE WHEN regexp_matches(coalesce(YEAR, ''), '[,"\r\n]') THEN 2 + length(coalesce(YEAR, '')) - length(replace(coalesce(YEAR, ''), '"', '')) ELSE 0 END) + (strlen(coalesce(MAKE, '')) + CASE WHEN regexp_matches(coalesce(MAKE, ''), '[,"\r\n]') THEN 2 + length(coalesce(MAKE, '')) - length(replace(coalesce(MAKE, ''), '"', '')) ELSE 0 END) + (strlen(coalesce(MODEL, '')) + CASE WHEN regexp_matches(coalesce(MODEL, ''), '[,"\r\n]') THEN 2 + length(coalesce(MODEL, '')) - length(replace(coalesce(MODEL, ''), '"', '')) ELSE 0 END) + 10) AS line_bytes FROM segment_rows GROUP BY segment_id)
SELECT CAST(s.segment_id AS BIGINT) AS segment_id, CAST(coalesce(l.n_rows, 0) AS BIGINT) AS n_rows,
       CAST(72 + coalesce(l.line_bytes, 0) AS BIGINT) AS size_bytes
FROM segments s LEFT JOIN line_sizes l USING (segment_id)
