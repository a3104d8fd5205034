WITH keyed AS (SELECT *, coalesce(member_id, md5(lower(email_address))) AS mid FROM audience_members),
current AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY list_id, mid ORDER BY last_changed DESC, status DESC, email_address DESC) AS k
    FROM keyed
  ) WHERE k = 1
),
cleaned AS (SELECT list_id, mid FROM current WHERE status = 'cleaned')
SELECT k.list_id, k.member_id, k.email_address, k.status, k.last_changed FROM keyed k
WHERE NOT EXISTS (SELECT 1 FROM cleaned c WHERE c.list_id = k.list_id AND c.mid = k.mid)
