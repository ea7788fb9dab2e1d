WITH o AS (
    SELECT *, created_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00' AS cur,
           status NOT IN ('cancelled', 'failed') AS rev
    FROM shop_orders
    WHERE created_at >= TIMESTAMPTZ '2025-05-02 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
), s AS (
    SELECT count(DISTINCT session_id) AS sessions FROM tracking_events
    WHERE occurred_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00' AND occurred_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
), agg AS (
    SELECT currency,
           sum(total_amount) FILTER (WHERE cur AND rev) AS revenue_sum,
           count(*) FILTER (WHERE cur) AS orders,
           count(DISTINCT customer_id) FILTER (WHERE cur AND rev) AS active_customers,
           count(*) FILTER (WHERE cur AND rev) AS revenue_orders,
           sum(total_amount) FILTER (WHERE NOT cur AND rev) AS prev_revenue
    FROM o GROUP BY currency
)
SELECT currency,
       CAST(coalesce(revenue_sum, 0) AS DECIMAL(18,2)) AS revenue,
       CAST(orders AS BIGINT) AS orders,
       CAST(active_customers AS BIGINT) AS active_customers,
       CAST(round(revenue_sum / nullif(revenue_orders, 0), 2) AS DECIMAL(18,2)) AS aov,
       CAST(s.sessions AS BIGINT) AS sessions,
       orders / nullif(CAST(s.sessions AS DOUBLE), 0) AS conversion,
       CAST(coalesce(revenue_sum, 0) AS DOUBLE) / nullif(CAST(prev_revenue AS DOUBLE), 0) - 1 AS revenue_growth
FROM agg, s
