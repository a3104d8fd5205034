WITH current AS (
  SELECT *, coalesce(member_id, md5(lower(email_address))) AS mid FROM audience_members
  QUALIFY row_number() OVER (PARTITION BY list_id, mid ORDER BY last_changed DESC, status DESC, email_address DESC) = 1
),
exported AS (
  SELECT r.segment_id, s.list_id, md5(lower(regexp_replace(r.email_address, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'))) AS mid, count(*) AS n
  FROM segment_rows r JOIN segments s USING (segment_id) WHERE r.status = 'subscribed' GROUP BY ALL
)
SELECT e.segment_id, e.mid AS member_id, e.list_id, c.status, c.last_changed, CAST(e.n AS BIGINT) AS n_rows
FROM exported e JOIN current c ON c.list_id = e.list_id AND c.mid = e.mid WHERE c.status <> 'subscribed'
