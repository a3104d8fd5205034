SELECT CAST(segment_id AS BIGINT) AS segment_id, status, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT lower(regexp_replace(email_address, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'))) AS BIGINT) AS distinct_emails
FROM segment_rows WHERE segment_id IN (SELECT segment_id FROM segments) GROUP BY segment_id, status
