SELECT CAST(line_no AS BIGINT) AS line_no, split_part(line, ' ', 1) AS list_id,
       CASE WHEN instr(line, ' ') > 0 THEN substr(line, instr(line, ' ') + 2) END AS name
FROM audience_registry WHERE NOT starts_with(line, '#')
