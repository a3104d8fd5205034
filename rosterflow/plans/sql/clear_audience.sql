SELECT list_id, member_id, email_address, status, last_changed FROM audience_members
WHERE list_id <> (SELECT min(list_id) FROM audiences WHERE name = 'Template Master Audience')
