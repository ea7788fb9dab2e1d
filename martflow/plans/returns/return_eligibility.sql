WITH ranks AS (
    SELECT order_id, return_id, row_number() OVER (PARTITION BY order_id ORDER BY min(requested_at), return_id) AS rank
    FROM return_requests GROUP BY order_id, return_id
), j AS (
    SELECT r.return_line_id, r.return_id, r.customer_id, r.requested_at, o.customer_id AS buyer, o.delivered_at,
           p.category_path[2] AS category, k.rank
    FROM return_requests r LEFT JOIN shop_orders o USING (order_id)
    LEFT JOIN catalog_products p ON p.product_id = r.product_id
    LEFT JOIN ranks k ON k.order_id = r.order_id AND k.return_id = r.return_id
), f AS (
    SELECT return_line_id, return_id, list_filter([
        CASE WHEN customer_id IS NULL OR NOT coalesce(customer_id = buyer, false) THEN 'not_owner' END,
        CASE WHEN delivered_at IS NULL THEN 'not_delivered' END,
        CASE WHEN requested_at > delivered_at + INTERVAL 30 DAY THEN 'window_passed' END,
        CASE WHEN category IN ('Beauty') THEN 'restricted_category' END,
        CASE WHEN rank > 3 THEN 'too_many_returns' END], lambda x: x IS NOT NULL) AS reasons
    FROM j
)
SELECT return_line_id, return_id, len(reasons) = 0 AS eligible, reasons FROM f
