SELECT list_id, name, contact, campaign_defaults, permission_reminder, email_type_option
FROM audiences WHERE list_id = (SELECT min(list_id) FROM audiences WHERE name = 'Template Master Audience')
