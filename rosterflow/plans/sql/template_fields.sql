SELECT tag, name, type, true AS public FROM merge_fields
WHERE list_id IN (SELECT list_id FROM audiences WHERE name = 'Template Master Audience') AND tag NOT IN ('FNAME', 'LNAME')
