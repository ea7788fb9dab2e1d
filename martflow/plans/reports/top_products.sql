WITH lines AS (
    SELECT DISTINCT ON (item_id) * FROM order_lines
), per_product AS (
    SELECT l.product_id, sum(l.total_price - l.discount_amount) AS revenue, sum(l.quantity) AS units
    FROM lines l JOIN shop_orders o ON o.order_id = l.order_id
    WHERE o.status NOT IN ('cancelled', 'failed') AND o.currency = 'VND'
    GROUP BY l.product_id
), ranked AS (
    SELECT coalesce(p.category_path[2], '(unknown)') AS category, pp.product_id, pp.revenue, pp.units,
           row_number() OVER (PARTITION BY coalesce(p.category_path[2], '(unknown)') ORDER BY pp.revenue DESC, pp.product_id) AS rank
    FROM per_product pp LEFT JOIN catalog_products p ON p.product_id = pp.product_id
)
SELECT category, CAST(rank AS INTEGER) AS rank, product_id, CAST(revenue AS DECIMAL(18,2)) AS revenue, CAST(units AS BIGINT) AS units
FROM ranked WHERE rank <= 10
