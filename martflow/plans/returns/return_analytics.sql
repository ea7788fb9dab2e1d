WITH lines AS (SELECT DISTINCT ON (item_id) * FROM order_lines), sold AS (
    SELECT coalesce(p.category_path[2], '(unknown)') AS category, count(DISTINCT l.item_id) AS sold_lines
    FROM lines l JOIN shop_orders o USING (order_id) LEFT JOIN catalog_products p ON p.product_id = l.product_id
    WHERE o.status NOT IN ('cancelled', 'failed') GROUP BY 1
), r AS (
    SELECT coalesce(p.category_path[2], '(unknown)') AS category, r.*,
           CASE WHEN r.refunded_at IS NOT NULL THEN (epoch_us(r.refunded_at) - epoch_us(r.requested_at)) / 1e6 / 86400.0 END AS days
    FROM return_requests r LEFT JOIN catalog_products p ON p.product_id = r.product_id
), ret AS (
    SELECT category, count(DISTINCT item_id) AS returned_lines, sum(refund_amount) AS refund_cost, avg(days) AS avg_processing_days FROM r GROUP BY 1
), rs AS (
    SELECT category, arg_min(return_reason, (-n, return_reason)) AS top_reason FROM (
        SELECT category, return_reason, count(*) AS n FROM r GROUP BY ALL
    ) GROUP BY category
)
SELECT coalesce(s.category, t.category) AS category, CAST(coalesce(s.sold_lines, 0) AS BIGINT) AS sold_lines,
       CAST(coalesce(t.returned_lines, 0) AS BIGINT) AS returned_lines,
       coalesce(t.returned_lines, 0) / nullif(CAST(s.sold_lines AS DOUBLE), 0) AS return_rate,
       CAST(coalesce(t.refund_cost, 0) AS DECIMAL(18,2)) AS refund_cost, t.avg_processing_days, rs.top_reason
FROM sold s FULL JOIN ret t ON s.category = t.category
LEFT JOIN rs ON rs.category = coalesce(s.category, t.category)
