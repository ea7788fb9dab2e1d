WITH lines AS (SELECT DISTINCT ON (item_id) * FROM order_lines), o AS (
    SELECT order_id, customer_id, created_at, total_amount FROM shop_orders
    WHERE status = 'completed' AND currency = 'VND' AND customer_id IS NOT NULL
), lm AS (
    SELECT l.order_id, sum((l.total_price - l.discount_amount) * CAST(CASE p.category_path[2] WHEN 'Electronics' THEN 2.0 WHEN 'Fashion' THEN 1.5 WHEN 'Books' THEN 1.2 ELSE 1.0 END AS DECIMAL(4,2))) AS milli
    FROM lines l JOIN o USING (order_id) LEFT JOIN catalog_products p ON p.product_id = l.product_id GROUP BY l.order_id
), sp AS (
    SELECT o.*, (SELECT sum(q.total_amount) FROM o q WHERE q.customer_id = o.customer_id
                  AND q.created_at >= o.created_at - INTERVAL 12 MONTH AND q.created_at < o.created_at) AS spend_12m
    FROM o
), m AS (
    SELECT sp.*, coalesce(lm.milli, 0) * CAST(CASE WHEN coalesce(spend_12m, 0) >= 50000000 THEN 2.0 WHEN coalesce(spend_12m, 0) >= 15000000 THEN 1.5
                                                     WHEN coalesce(spend_12m, 0) >= 5000000 THEN 1.2 ELSE 1.0 END AS DECIMAL(4,2)) AS total
    FROM sp LEFT JOIN lm USING (order_id)
)
SELECT customer_id, 'welcome' AS source, customer_id AS ref, created_at AS earned_at, CAST(500 AS BIGINT) AS points FROM shoppers
UNION ALL
SELECT customer_id, 'order', order_id, created_at, CAST(floor(total) AS BIGINT) // 1000 FROM m
