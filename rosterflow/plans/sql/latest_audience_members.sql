WITH keyed AS (SELECT *, coalesce(member_id, md5(lower(email_address))) AS mid FROM audience_members),
current AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY list_id, mid ORDER BY last_changed DESC, status DESC, email_address DESC) AS k
    FROM keyed
  ) WHERE k = 1
),
versions AS (
  SELECT list_id, mid, count(*) AS n FROM (
    SELECT DISTINCT list_id, mid, member_id, email_address, status, last_changed,
           list_sort(map_entries(merge_fields)) AS mf
    FROM keyed
  ) GROUP BY list_id, mid
)
SELECT c.list_id, c.mid AS member_id, c.email_address, c.status, c.last_changed, CAST(v.n AS BIGINT) AS n_versions
FROM current c JOIN versions v USING (list_id, mid)
