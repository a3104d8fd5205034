SELECT url, split_part(split_part(url, '?', 1), '/', -1) AS archive_name
FROM (SELECT DISTINCT response_body_url AS url FROM batch_snapshots WHERE response_body_url IS NOT NULL)
