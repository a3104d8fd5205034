SELECT list_id, name FROM audiences
