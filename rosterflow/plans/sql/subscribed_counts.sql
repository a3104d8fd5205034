WITH keyed AS (SELECT *, coalesce(member_id, md5(lower(email_address))) AS mid FROM audience_members),
current AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY list_id, mid ORDER BY last_changed DESC, status DESC, email_address DESC) AS k
    FROM keyed
  ) WHERE k = 1
),
c AS (SELECT list_id, count(*) AS n FROM current WHERE status = 'subscribed' GROUP BY list_id)
SELECT a.list_id, CAST(coalesce(c.n, 0) AS BIGINT) AS subscribed FROM audiences a LEFT JOIN c USING (list_id)
