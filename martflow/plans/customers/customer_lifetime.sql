WITH o AS (
    SELECT order_id, customer_id, currency, total_amount, created_at FROM shop_orders
    WHERE status NOT IN ('cancelled', 'failed') AND customer_id IS NOT NULL
      AND created_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
), r AS (
    SELECT order_id, sum(refunded_amount) AS refunded FROM payments GROUP BY order_id
), head AS (
    SELECT customer_id, currency, count(*) AS orders, sum(total_amount) AS spend,
           sum(coalesce(r.refunded, 0)) AS refunded, min(created_at) AS first_order_at, max(created_at) AS last_order_at
    FROM o LEFT JOIN r USING (order_id) GROUP BY customer_id, currency
), lines AS (
    SELECT DISTINCT ON (item_id) * FROM order_lines
), cats AS (
    SELECT o.customer_id, o.currency, p.category_path[2] AS category, sum(l.total_price - l.discount_amount) AS revenue
    FROM lines l JOIN o USING (order_id) JOIN catalog_products p ON p.product_id = l.product_id
    WHERE p.category_path[2] IS NOT NULL
    GROUP BY ALL
), top AS (
    SELECT customer_id, currency, list(category ORDER BY revenue DESC, category) AS cats
    FROM cats GROUP BY customer_id, currency
)
SELECT h.customer_id, h.currency, CAST(h.orders AS BIGINT) AS orders,
       CAST(h.spend - h.refunded AS DECIMAL(18,2)) AS net_spend,
       CAST(round(h.spend / h.orders, 2) AS DECIMAL(18,2)) AS aov,
       h.first_order_at, h.last_order_at,
       CAST(floor((epoch_us(TIMESTAMPTZ '2025-07-01 00:00:00+00') - epoch_us(h.last_order_at)) / 86400000000) AS INTEGER) AS recency_days,
       coalesce(t.cats[1:3], []) AS top_categories
FROM head h LEFT JOIN top t USING (customer_id, currency)
