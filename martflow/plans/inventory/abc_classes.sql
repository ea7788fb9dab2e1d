WITH lines AS (SELECT DISTINCT ON (item_id) * FROM order_lines), r AS (
    SELECT l.warehouse_id, l.product_id, sum(l.total_price - l.discount_amount) AS revenue
    FROM lines l JOIN shop_orders o USING (order_id)
    WHERE o.status NOT IN ('cancelled', 'failed') AND o.currency = 'VND' GROUP BY ALL HAVING sum(l.total_price - l.discount_amount) > 0
), k AS (
    SELECT *, row_number() OVER w AS rank,
           coalesce(sum(revenue) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) / CAST(sum(revenue) OVER (PARTITION BY warehouse_id) AS DOUBLE) AS prior_share
    FROM r WINDOW w AS (PARTITION BY warehouse_id ORDER BY revenue DESC, product_id)
)
SELECT warehouse_id, product_id, CAST(revenue AS DECIMAL(18,2)) AS revenue, CAST(rank AS INTEGER) AS rank, prior_share,
       CASE WHEN prior_share < 0.8 THEN 'A' WHEN prior_share < 0.95 THEN 'B' ELSE 'C' END AS class
FROM k
