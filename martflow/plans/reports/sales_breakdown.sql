WITH lines AS (
    SELECT DISTINCT ON (item_id) * FROM order_lines
), f AS (
    SELECT o.currency,
           coalesce(p.category_path[2], '(unknown)') AS category,
           coalesce(p.brand, '(unknown)') AS brand,
           l.order_id, l.quantity, l.total_price - l.discount_amount AS line_revenue
    FROM lines l
    JOIN shop_orders o ON o.order_id = l.order_id AND o.status NOT IN ('cancelled', 'failed')
    LEFT JOIN catalog_products p ON p.product_id = l.product_id
), agg AS (
    SELECT currency, 2 AS level, category, brand, sum(line_revenue) AS revenue, sum(quantity) AS units, count(DISTINCT order_id) AS orders FROM f GROUP BY currency, category, brand
    UNION ALL
    SELECT currency, 1, category, NULL, sum(line_revenue), sum(quantity), count(DISTINCT order_id) FROM f GROUP BY currency, category
    UNION ALL
    SELECT currency, 0, NULL, NULL, sum(line_revenue), sum(quantity), count(DISTINCT order_id) FROM f GROUP BY currency
)
SELECT currency, CAST(level AS INTEGER) AS level, category, brand,
       CAST(revenue AS DECIMAL(18,2)) AS revenue, CAST(units AS BIGINT) AS units, CAST(orders AS BIGINT) AS orders,
       CAST(revenue AS DOUBLE) / nullif(CAST(max(CASE WHEN level = 0 THEN revenue END) OVER (PARTITION BY currency) AS DOUBLE), 0) AS share
FROM agg
