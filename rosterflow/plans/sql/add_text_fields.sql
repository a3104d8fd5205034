SELECT a.list_id, t.tag, lower(t.tag) AS name, 'text' AS type
FROM audiences a, (SELECT unnest(['FNAME','LNAME','CITY','PROVINCE','ZIP_CODE','YEAR','MAKE','MODEL']) AS tag) t
