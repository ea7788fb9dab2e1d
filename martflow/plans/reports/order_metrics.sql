SELECT CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) AS month,
       count(*) AS orders,
       count(*) FILTER (WHERE status IN ('pending', 'confirmed', 'processing', 'shipped')) AS open,
       count(*) FILTER (WHERE status IN ('delivered', 'completed')) AS completed,
       count(*) FILTER (WHERE status IN ('cancelled', 'failed')) AS cancelled,
       count(*) FILTER (WHERE status = 'refunded') AS refunded,
       count(*) FILTER (WHERE status IN ('cancelled', 'failed')) / count(*) AS cancellation_rate,
       count(*) FILTER (WHERE status IN ('delivered', 'completed')) / count(*) AS completion_rate
FROM shop_orders GROUP BY 1
