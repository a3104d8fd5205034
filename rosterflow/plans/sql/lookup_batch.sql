WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY polled_at DESC, list_position(['pending','preprocessing','started','finalizing','finished'], status) DESC, finished_operations DESC) AS k
    FROM batch_snapshots
  ) WHERE k = 1
)
SELECT batch_id, status, response_body_url FROM latest
WHERE batch_id = (SELECT min(batch_id) FROM batch_snapshots WHERE status = 'finished')
