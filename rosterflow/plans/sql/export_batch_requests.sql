SELECT list_id, CAST(NULL AS BIGINT) AS segment_id, 'GET' AS method, '/lists/' || list_id || '/members' AS path,
       CAST(100 AS BIGINT) AS count, CAST(0 AS BIGINT) AS "offset" FROM audiences
UNION ALL
SELECT list_id, CAST(segment_id AS BIGINT), 'GET', '/lists/' || list_id || '/segments/' || CAST(segment_id AS VARCHAR) || '/members',
       100, 0 FROM segments
