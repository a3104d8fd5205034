WITH landed AS (
  SELECT segment_id, count(*) AS n, count(DISTINCT lower(regexp_replace(email_address, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'))) AS d FROM segment_rows GROUP BY segment_id
)
SELECT CAST(s.segment_id AS BIGINT) AS segment_id, s.name, s.kind, CAST(s.member_count AS BIGINT) AS member_count,
       CAST(coalesce(l.n, 0) AS BIGINT) AS landed_rows, CAST(coalesce(l.d, 0) AS BIGINT) AS distinct_emails
FROM segments s LEFT JOIN landed l USING (segment_id)
