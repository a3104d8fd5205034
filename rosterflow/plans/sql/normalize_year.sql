SELECT year_raw, CAST(coalesce(CASE WHEN regexp_full_match(regexp_replace(year_raw, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trunc(CAST(regexp_replace(year_raw, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS DOUBLE)) AS INTEGER) END, 9999) AS INTEGER) AS year
FROM (SELECT DISTINCT YEAR AS year_raw FROM segment_rows)
