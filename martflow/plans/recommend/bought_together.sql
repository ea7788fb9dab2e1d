WITH lines AS (SELECT DISTINCT ON (item_id) * FROM order_lines), b AS (
    SELECT DISTINCT l.order_id, o.customer_id, l.product_id FROM lines l JOIN shop_orders o USING (order_id) WHERE o.status NOT IN ('cancelled', 'failed')
), n AS (SELECT count(DISTINCT order_id) AS n FROM b),
pi AS (SELECT product_id, count(*) AS baskets FROM b GROUP BY product_id),
pr AS (
    SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS pair_orders
    FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY ALL HAVING count(*) >= 2
)
SELECT pr.product_a, pr.product_b, CAST(pr.pair_orders AS BIGINT) AS pair_orders, pr.pair_orders / CAST(n.n AS DOUBLE) AS support,
       pr.pair_orders / CAST(a.baskets AS DOUBLE) AS confidence,
       (pr.pair_orders / CAST(a.baskets AS DOUBLE)) / (bb.baskets / CAST(n.n AS DOUBLE)) AS lift
FROM pr JOIN pi a ON a.product_id = pr.product_a JOIN pi bb ON bb.product_id = pr.product_b, n
