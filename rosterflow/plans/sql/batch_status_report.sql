WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY polled_at DESC, list_position(['pending','preprocessing','started','finalizing','finished'], status) DESC, finished_operations DESC) AS k
    FROM batch_snapshots
  ) WHERE k = 1
),
n AS (SELECT batch_id, count(*) AS n FROM (SELECT DISTINCT * FROM batch_snapshots) GROUP BY batch_id)
SELECT l.batch_id, l.list_id, l.operation, l.status, l.total_operations, l.finished_operations, l.errored_operations,
       l.submitted_at, l.completed_at, l.response_body_url,
       split_part(split_part(l.response_body_url, '?', 1), '/', -1) AS archive_name, CAST(n.n AS BIGINT) AS n_snapshots
FROM latest l JOIN n USING (batch_id)
