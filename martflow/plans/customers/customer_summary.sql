WITH base AS (
    SELECT customer_id, coalesce(customer_group, 'none') AS segment,
           created_at >= TIMESTAMPTZ '2025-04-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-07-01 00:00:00+00' AS is_new
    FROM shoppers
    WHERE created_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
      AND (deleted_at IS NULL OR deleted_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00')
), buyers AS (
    SELECT customer_id,
           bool_or(created_at >= TIMESTAMPTZ '2025-04-01 00:00:00+00') AS active,
           bool_or(created_at < TIMESTAMPTZ '2025-04-01 00:00:00+00') AS prev_active
    FROM shop_orders
    WHERE status NOT IN ('cancelled', 'failed') AND customer_id IS NOT NULL
      AND created_at >= TIMESTAMPTZ '2024-12-30 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
    GROUP BY customer_id
), f AS (
    SELECT b.segment, b.is_new, coalesce(u.active, false) AS active, coalesce(u.prev_active, false) AS prev_active
    FROM base b LEFT JOIN buyers u USING (customer_id)
), agg AS (
    SELECT segment, count(*) AS customers, count(*) FILTER (WHERE is_new) AS new_customers,
           count(*) FILTER (WHERE active) AS active_customers,
           count(*) FILTER (WHERE prev_active) AS prev_buyers,
           count(*) FILTER (WHERE prev_active AND active) AS retained
    FROM f GROUP BY segment
    UNION ALL
    SELECT 'all', count(*), count(*) FILTER (WHERE is_new), count(*) FILTER (WHERE active),
           count(*) FILTER (WHERE prev_active), count(*) FILTER (WHERE prev_active AND active)
    FROM f
)
SELECT segment, CAST(customers AS BIGINT) AS customers, CAST(new_customers AS BIGINT) AS new_customers,
       CAST(active_customers AS BIGINT) AS active_customers,
       retained / nullif(CAST(prev_buyers AS DOUBLE), 0) AS retention,
       1 - retained / nullif(CAST(prev_buyers AS DOUBLE), 0) AS churn
FROM agg
