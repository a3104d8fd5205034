SELECT CAST(segment_id AS BIGINT) AS segment_id, name, kind, CAST(member_count AS BIGINT) AS member_count
FROM segments WHERE list_id = (SELECT list_id FROM segments WHERE segment_id = 7000000000001)
