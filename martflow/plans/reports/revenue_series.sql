WITH refunds AS (
    SELECT order_id, sum(refunded_amount) AS refunded FROM payments GROUP BY order_id
), o AS (
    SELECT CAST(date_trunc('month', o.created_at AT TIME ZONE 'UTC') AS DATE) AS period_start,
           o.currency, o.customer_id, o.total_amount, r.refunded,
           o.status NOT IN ('cancelled', 'failed') AS rev
    FROM shop_orders o LEFT JOIN refunds r USING (order_id)
), facts AS (
    SELECT period_start, currency,
           sum(total_amount) AS gmv,
           sum(CASE WHEN rev THEN total_amount END) AS revenue,
           count(*) AS orders,
           count(DISTINCT CASE WHEN rev THEN customer_id END) AS customers,
           count(*) FILTER (WHERE rev) AS revenue_orders,
           sum(refunded) AS refunds
    FROM o GROUP BY ALL
), cal AS (
    SELECT currency, CAST(unnest(generate_series(min(period_start), max(period_start), INTERVAL 1 MONTH)) AS DATE) AS period_start
    FROM facts GROUP BY currency
), filled AS (
    SELECT c.period_start, c.currency,
           CAST(coalesce(f.gmv, 0) AS DECIMAL(18,2)) AS gmv,
           CAST(coalesce(f.revenue, 0) AS DECIMAL(18,2)) AS revenue,
           CAST(coalesce(f.orders, 0) AS BIGINT) AS orders,
           CAST(coalesce(f.customers, 0) AS BIGINT) AS customers,
           CAST(round(f.revenue / nullif(f.revenue_orders, 0), 2) AS DECIMAL(18,2)) AS aov,
           CAST(coalesce(f.refunds, 0) AS DECIMAL(18,2)) AS refunds
    FROM cal c LEFT JOIN facts f USING (currency, period_start)
)
SELECT period_start, currency, gmv, revenue, orders, customers, aov, refunds,
       CAST(revenue - refunds AS DECIMAL(18,2)) AS net_revenue,
       CAST(revenue AS DOUBLE) / nullif(CAST(lag(revenue) OVER (PARTITION BY currency ORDER BY period_start) AS DOUBLE), 0) - 1 AS growth
FROM filled
