WITH lines AS (SELECT DISTINCT ON (item_id) * FROM order_lines), fo AS (
    SELECT seller_id, arg_min(order_id, (created_at, order_id)) AS first_order_id
    FROM (SELECT DISTINCT l.seller_id, l.order_id, o.created_at FROM lines l JOIN shop_orders o USING (order_id)) GROUP BY seller_id
), sold AS (
    SELECT seller_id, count(DISTINCT item_id) AS sold FROM lines GROUP BY seller_id
), ret AS (
    SELECT l.seller_id, count(DISTINCT r.item_id) AS returned FROM (SELECT DISTINCT item_id FROM return_requests) r JOIN lines l USING (item_id) GROUP BY 1
), risky AS (
    SELECT s.seller_id FROM sold s LEFT JOIN ret USING (seller_id) WHERE coalesce(ret.returned, 0) / CAST(s.sold AS DOUBLE) > 0.08
), po AS (
    SELECT l.order_id, bool_or(coalesce(p.is_fragile, false)) AS fragile, bool_or(fo.first_order_id = l.order_id) AS first,
           bool_or(rk.seller_id IS NOT NULL) AS risky
    FROM lines l LEFT JOIN catalog_products p ON p.product_id = l.product_id LEFT JOIN fo ON fo.seller_id = l.seller_id
    LEFT JOIN risky rk ON rk.seller_id = l.seller_id GROUP BY l.order_id
), m AS (
    SELECT o.order_id, list_filter([CASE WHEN o.currency = 'VND' AND o.total_amount > 5000000 THEN 'high_value' END,
                                    CASE WHEN coalesce(po.fragile, false) THEN 'fragile' END,
                                    CASE WHEN coalesce(po.first, false) THEN 'seller_first_order' END,
                                    CASE WHEN coalesce(po.risky, false) THEN 'seller_return_rate' END], lambda x: x IS NOT NULL) AS mand,
           CAST(('0x' || substr(md5(CAST(o.order_id AS VARCHAR)), 1, 8))::UBIGINT % 100 AS BIGINT) < 10 AS sampled
    FROM shop_orders o LEFT JOIN po USING (order_id) WHERE o.status NOT IN ('cancelled', 'failed')
), r AS (
    SELECT order_id, CASE WHEN len(mand) > 0 THEN mand WHEN sampled THEN ['sample'] ELSE CAST([] AS VARCHAR[]) END AS reasons FROM m
)
SELECT order_id, len(reasons) > 0 AS qc, reasons FROM r
