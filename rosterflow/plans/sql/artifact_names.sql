SELECT CAST(segment_id AS BIGINT) AS segment_id, name || '.csv' AS csv_name,
       regexp_replace(name, '[\s\p{Z}\x{0B}\x{85}]+', '', 'g') || '-part-1.csv' AS part_name,
       split_part(name || '.csv', '.', 1) || '.json' AS json_name
FROM segments
