WITH keyed AS (SELECT *, coalesce(member_id, md5(lower(email_address))) AS mid FROM audience_members),
current AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY list_id, mid ORDER BY last_changed DESC, status DESC, email_address DESC) AS k
    FROM keyed
  ) WHERE k = 1
)
SELECT list_id, mid AS member_id, email_address FROM current WHERE status = 'subscribed'
