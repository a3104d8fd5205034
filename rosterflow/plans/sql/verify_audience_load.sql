WITH sent AS (
  SELECT s.list_id, md5(lower(r.email_address)) AS id,
         [r.status, coalesce(FNAME, ''), coalesce(LNAME, ''), coalesce(CITY, ''), coalesce(PROVINCE, ''),
          coalesce(ZIP_CODE, ''), coalesce(YEAR, ''), coalesce(MAKE, ''), coalesce(MODEL, '')] AS v
  FROM segment_rows r JOIN segments s USING (segment_id)
),
current AS (
  SELECT list_id, id, list_concat([status], list_transform(['FNAME', 'LNAME', 'CITY', 'PROVINCE', 'ZIP_CODE', 'YEAR', 'MAKE', 'MODEL'],
         lambda t: coalesce(merge_fields[t], ''))) AS v
  FROM (SELECT *, coalesce(member_id, md5(lower(email_address))) AS id FROM audience_members)
  QUALIFY rank() OVER (PARTITION BY list_id, id ORDER BY last_changed DESC, status DESC) = 1
)
SELECT list_id, id AS member_id, count(*) AS sent_rows,
       CASE WHEN (list_id, id) NOT IN (SELECT (list_id, id) FROM current) THEN 'missing'
            WHEN bool_or((list_id, id, v) IN (SELECT (list_id, id, v) FROM current)) THEN 'same' ELSE 'changed' END AS state
FROM sent GROUP BY list_id, id
