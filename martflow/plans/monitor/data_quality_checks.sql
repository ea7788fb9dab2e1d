WITH c AS (
SELECT 'orders_id_unique' AS check_name, CAST(sum(n) AS BIGINT) AS total, CAST(sum(CASE WHEN n > 1 THEN n ELSE 0 END) AS BIGINT) AS failed
FROM (SELECT order_id, count(*) AS n FROM shop_orders GROUP BY order_id)
UNION ALL
SELECT 'lines_id_unique', sum(n), sum(CASE WHEN n > 1 THEN n ELSE 0 END) FROM (SELECT item_id, count(*) AS n FROM order_lines GROUP BY item_id)
UNION ALL
SELECT 'lines_order_exists', count(*), count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) FROM order_lines
UNION ALL
SELECT 'lines_product_exists', count(*), count(*) FILTER (WHERE product_id NOT IN (SELECT product_id FROM catalog_products WHERE product_id IS NOT NULL)) FROM order_lines
UNION ALL
SELECT 'lines_quantity_positive', count(*), count(*) FILTER (WHERE quantity <= 0) FROM order_lines
UNION ALL
SELECT 'orders_total_nonnegative', count(*), count(*) FILTER (WHERE total_amount < 0) FROM shop_orders
UNION ALL
SELECT 'payments_order_exists', count(*), count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) FROM payments
UNION ALL
SELECT 'events_id_present', count(*), count(*) FILTER (WHERE event_id IS NULL OR trim(event_id) = '') FROM tracking_events
UNION ALL
SELECT 'events_fresh', 1, CASE WHEN max(received_at) IS NULL OR max(received_at) < TIMESTAMPTZ '2025-07-01 00:00:00+00' - INTERVAL 1 HOUR THEN 1 ELSE 0 END FROM tracking_events
)
SELECT check_name, CAST(total AS BIGINT) AS total, CAST(failed AS BIGINT) AS failed, failed = 0 AS passed FROM c
