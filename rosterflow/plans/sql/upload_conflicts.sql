WITH r AS (
  SELECT r.segment_id, s.list_id, md5(lower(r.email_address)) AS mid FROM segment_rows r JOIN segments s USING (segment_id)
),
existing AS (SELECT DISTINCT list_id, coalesce(member_id, md5(lower(email_address))) AS mid FROM audience_members),
per AS (SELECT segment_id, list_id, mid, count(*) AS c FROM r GROUP BY ALL)
SELECT CAST(p.segment_id AS BIGINT) AS segment_id, p.list_id, CAST(sum(p.c) AS BIGINT) AS rows,
       CAST(count(*) AS BIGINT) AS distinct_ids, CAST(count(e.mid) AS BIGINT) AS existing_ids
FROM per p LEFT JOIN existing e ON e.list_id = p.list_id AND e.mid = p.mid
GROUP BY p.segment_id, p.list_id
