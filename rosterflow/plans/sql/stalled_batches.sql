WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY polled_at DESC, list_position(['pending','preprocessing','started','finalizing','finished'], status) DESC, finished_operations DESC) AS k
    FROM batch_snapshots
  ) WHERE k = 1
),
a AS (SELECT max(polled_at) AS as_of FROM batch_snapshots)
SELECT batch_id, list_id, operation, status, polled_at AS last_polled_at,
       CAST((epoch_us(a.as_of) - epoch_us(polled_at)) // 1000000 AS BIGINT) AS idle_seconds
FROM latest, a
WHERE status <> 'finished' AND polled_at < a.as_of - INTERVAL 1 HOUR
