WITH keyed AS (SELECT *, coalesce(member_id, md5(lower(email_address))) AS mid FROM audience_members),
current AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY list_id, mid ORDER BY last_changed DESC, status DESC, email_address DESC) AS k
    FROM keyed
  ) WHERE k = 1
),
k AS (SELECT DISTINCT lower(regexp_replace(email_address, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g')) AS email_key, list_id FROM current)
SELECT email_key, CAST(count(*) AS BIGINT) AS n_audiences, list(list_id ORDER BY list_id) AS list_ids
FROM k GROUP BY email_key HAVING count(*) >= 2
