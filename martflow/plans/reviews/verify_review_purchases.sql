WITH lines AS (SELECT DISTINCT ON (item_id) * FROM order_lines), b AS (
    SELECT DISTINCT l.order_id, l.product_id, o.customer_id, o.delivered_at FROM lines l JOIN shop_orders o USING (order_id)
    WHERE o.delivered_at IS NOT NULL
), u AS (
    SELECT DISTINCT order_id, product_id FROM return_requests WHERE status IN ('refunded', 'completed')
), m AS (
    SELECT r.review_id, bool_or(u.order_id IS NULL) AS kept
    FROM product_reviews r JOIN b ON b.customer_id = r.customer_id AND b.product_id = r.product_id
       AND b.delivered_at <= r.created_at AND r.created_at <= b.delivered_at + INTERVAL 90 DAY
    LEFT JOIN u ON u.order_id = b.order_id AND u.product_id = b.product_id
    GROUP BY r.review_id
), k AS (
    SELECT r.review_id, row_number() OVER (PARTITION BY r.customer_id, r.product_id ORDER BY r.created_at, r.review_id) AS rn, m.kept
    FROM product_reviews r LEFT JOIN m USING (review_id)
), s AS (
    SELECT review_id, CASE WHEN rn > 1 THEN 'duplicate' WHEN kept THEN 'verified' WHEN kept IS NOT NULL THEN 'returned' ELSE 'unverified' END AS status FROM k
)
SELECT review_id, status = 'verified' AS verified, status FROM s
