WITH agg AS (
    SELECT CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) AS month, channel, currency,
           count(*) AS orders,
           sum(total_amount) AS gmv,
           sum(total_amount) FILTER (WHERE status NOT IN ('cancelled', 'failed')) AS revenue_sum,
           count(*) FILTER (WHERE status NOT IN ('cancelled', 'failed')) AS revenue_orders
    FROM shop_orders GROUP BY ALL
)
SELECT month, channel, currency, CAST(orders AS BIGINT) AS orders,
       CAST(gmv AS DECIMAL(18,2)) AS gmv,
       CAST(coalesce(revenue_sum, 0) AS DECIMAL(18,2)) AS revenue,
       CAST(round(revenue_sum / nullif(revenue_orders, 0), 2) AS DECIMAL(18,2)) AS aov,
       CAST(gmv AS DOUBLE) / CAST(sum(gmv) OVER (PARTITION BY month, currency) AS DOUBLE) AS gmv_share
FROM agg
