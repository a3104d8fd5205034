SELECT CAST(segment_id AS BIGINT) AS segment_id, CAST(member_count AS BIGINT) AS member_count,
       CAST((CASE WHEN member_count < 200 THEN 50 WHEN member_count > 200 AND member_count < 600 THEN 100 WHEN member_count > 600 AND member_count < 800 THEN 150 WHEN member_count > 800 AND member_count < 1000 THEN 200 ELSE 500 END) AS BIGINT) AS page_size,
       CAST(CASE WHEN member_count > 0 THEN (member_count + (CASE WHEN member_count < 200 THEN 50 WHEN member_count > 200 AND member_count < 600 THEN 100 WHEN member_count > 600 AND member_count < 800 THEN 150 WHEN member_count > 800 AND member_count < 1000 THEN 200 ELSE 500 END) - 1) // (CASE WHEN member_count < 200 THEN 50 WHEN member_count > 200 AND member_count < 600 THEN 100 WHEN member_count > 600 AND member_count < 800 THEN 150 WHEN member_count > 800 AND member_count < 1000 THEN 200 ELSE 500 END) ELSE 0 END AS BIGINT) AS parts,
       CAST(0 AS BIGINT) AS start_offset, CAST(1 AS BIGINT) AS start_counter
FROM segments
