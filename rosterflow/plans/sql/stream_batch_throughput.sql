WITH fin AS (
  SELECT * FROM batch_snapshots WHERE status = 'finished'
  QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY received_at, polled_at, completed_at) = 1
)
SELECT date_trunc('hour', completed_at) AS window_start, operation, CAST(count(*) AS BIGINT) AS n_batches,
       CAST(sum(finished_operations) AS BIGINT) AS operations_finished, CAST(sum(errored_operations) AS BIGINT) AS operations_errored
FROM fin GROUP BY ALL
