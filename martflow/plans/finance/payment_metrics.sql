SELECT CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) AS month, payment_method, payment_provider,
       CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE status IN ('captured', 'partially_refunded', 'refunded')) AS BIGINT) AS succeeded,
       CAST(count(*) FILTER (WHERE status = 'failed') AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE status IN ('refunded', 'partially_refunded')) AS BIGINT) AS refunded,
       count(*) FILTER (WHERE status IN ('captured', 'partially_refunded', 'refunded')) / CAST(count(*) AS DOUBLE) AS success_rate,
       count(*) FILTER (WHERE status = 'failed') / CAST(count(*) AS DOUBLE) AS failure_rate,
       count(*) FILTER (WHERE status IN ('refunded', 'partially_refunded')) / nullif(CAST(count(*) FILTER (WHERE status IN ('captured', 'partially_refunded', 'refunded')) AS DOUBLE), 0) AS refund_rate
FROM payments GROUP BY 1, 2, 3
