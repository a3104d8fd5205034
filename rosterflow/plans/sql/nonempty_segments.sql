SELECT CAST(segment_id AS BIGINT) AS segment_id, name, CAST(member_count AS BIGINT) AS member_count,
       member_count <> 0 AS exportable FROM segments
