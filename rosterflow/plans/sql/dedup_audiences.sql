WITH current AS (
  SELECT *, coalesce(member_id, md5(lower(email_address))) AS mid FROM audience_members
  QUALIFY row_number() OVER (PARTITION BY list_id, mid ORDER BY last_changed DESC, status DESC, email_address DESC) = 1
),
subscribed AS (SELECT list_id, mid, count(*) OVER (PARTITION BY list_id) AS n FROM current WHERE status = 'subscribed'),
ranked AS (
  SELECT *, first(list_id) OVER w AS kept, row_number() OVER w AS k FROM subscribed WINDOW w AS (PARTITION BY mid ORDER BY n DESC, list_id)
)
SELECT list_id, mid AS member_id, kept AS kept_list_id FROM ranked WHERE k > 1
