WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY polled_at DESC, list_position(['pending','preprocessing','started','finalizing','finished'], status) DESC, finished_operations DESC) AS k
    FROM batch_snapshots
  ) WHERE k = 1
)
SELECT list_id, operation, CAST(count(*) AS BIGINT) AS n_batches, CAST(sum(total_operations) AS BIGINT) AS total,
       CAST(sum(finished_operations) AS BIGINT) AS finished, CAST(sum(errored_operations) AS BIGINT) AS errored,
       CASE WHEN sum(total_operations) <> 0 THEN CAST(sum(errored_operations) AS DOUBLE) / sum(total_operations) END AS error_rate
FROM latest WHERE status = 'finished' GROUP BY list_id, operation
