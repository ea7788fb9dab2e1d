WITH lines AS (SELECT DISTINCT ON (item_id) * FROM order_lines), ln AS (
    SELECT l.item_id, l.product_id, l.sku, l.warehouse_id, l.unit_price, o.created_at, o.currency
    FROM lines l JOIN shop_orders o USING (order_id)
), c AS (
    SELECT ln.item_id, CASE WHEN p.warehouse_id = ln.warehouse_id THEN 1 WHEN p.warehouse_id IS NULL THEN 2 END AS level, p.*
    FROM ln JOIN price_list p ON p.sku = ln.sku AND p.currency = ln.currency
    WHERE p.is_active AND p.effective_from <= ln.created_at AND (p.effective_to IS NULL OR ln.created_at < p.effective_to)
    UNION ALL
    SELECT ln.item_id, CASE WHEN p.warehouse_id = ln.warehouse_id THEN 3 WHEN p.warehouse_id IS NULL THEN 4 END, p.*
    FROM ln JOIN price_list p ON p.product_id = ln.product_id AND p.currency = ln.currency
    WHERE p.is_active AND p.effective_from <= ln.created_at AND (p.effective_to IS NULL OR ln.created_at < p.effective_to)
), b AS (
    SELECT item_id, arg_min((level, price_id, coalesce(sale_price, base_price)), (level, -epoch_us(effective_from), -price_id)) AS x
    FROM c WHERE level IS NOT NULL GROUP BY item_id
)
SELECT ln.item_id, CAST(b.x[1] AS INTEGER) AS level, b.x[2] AS price_id, CAST(b.x[3] AS DECIMAL(18,2)) AS resolved_price, ln.unit_price,
       coalesce(b.x[3] IS NOT NULL AND b.x[3] <> ln.unit_price, false) AS differs
FROM ln LEFT JOIN b USING (item_id)
