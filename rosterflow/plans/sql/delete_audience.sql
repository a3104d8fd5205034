WITH l AS (SELECT (SELECT min(list_id) FROM audiences WHERE name = 'Template Master Audience') AS id),
owned AS (SELECT segment_id FROM segments WHERE list_id = (SELECT id FROM l))
SELECT 'audiences' AS table_name, CAST(count(*) AS BIGINT) AS rows_before,
       CAST(count(*) FILTER (WHERE list_id <> (SELECT id FROM l)) AS BIGINT) AS rows_after FROM audiences
UNION ALL
SELECT 'merge_fields', count(*), count(*) FILTER (WHERE list_id <> (SELECT id FROM l)) FROM merge_fields
UNION ALL
SELECT 'segments', count(*), count(*) FILTER (WHERE list_id <> (SELECT id FROM l)) FROM segments
UNION ALL
SELECT 'segment_rows', count(*), count(*) FILTER (WHERE segment_id NOT IN (SELECT segment_id FROM owned)) FROM segment_rows
UNION ALL
SELECT 'audience_members', count(*), count(*) FILTER (WHERE list_id <> (SELECT id FROM l)) FROM audience_members
