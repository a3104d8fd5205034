WITH s AS (SELECT segment_id, list_id, member_count AS n, (CASE WHEN member_count < 200 THEN 50 WHEN member_count > 200 AND member_count < 600 THEN 100 WHEN member_count > 600 AND member_count < 800 THEN 150 WHEN member_count > 800 AND member_count < 1000 THEN 200 ELSE 500 END) AS sz FROM segments WHERE member_count > 0),
p AS (SELECT segment_id, list_id, sz, unnest(range(0, n, sz)) AS off FROM s)
SELECT CAST(segment_id AS BIGINT) AS segment_id, 'GET' AS method,
       '/lists/' || list_id || '/segments/' || CAST(segment_id AS VARCHAR) || '/members' AS path,
       CAST(sz AS BIGINT) AS count, CAST(off AS BIGINT) AS "offset"
FROM p
