WITH live AS (
    SELECT product_id, sku, trim(name) AS name, brand, category_path FROM catalog_products
    WHERE lower(trim(status)) = 'active' AND (deleted_at IS NULL OR deleted_at > TIMESTAMPTZ '2025-07-01 00:00:00+00')
), v AS (
    SELECT product_id, warehouse_id,
           arg_min(least(base_price, coalesce(sale_price, base_price)), (-epoch_us(effective_from), -price_id)) AS eff,
           arg_min(currency, (-epoch_us(effective_from), -price_id)) AS cur
    FROM price_list WHERE is_active AND effective_from <= TIMESTAMPTZ '2025-07-01 00:00:00+00' AND (effective_to IS NULL OR TIMESTAMPTZ '2025-07-01 00:00:00+00' < effective_to) GROUP BY ALL
), e AS (
    SELECT s.product_id, s.warehouse_id, s.inventory_id, s.quantity_available - s.quantity_reserved AS avail,
           coalesce(w.eff, g.eff) AS price, CASE WHEN w.eff IS NOT NULL THEN w.cur ELSE g.cur END AS cur, g.eff AS g_eff, g.cur AS g_cur
    FROM stock_levels s
    LEFT JOIN v w ON w.product_id = s.product_id AND w.warehouse_id = s.warehouse_id
    LEFT JOIN v g ON g.product_id = s.product_id AND g.warehouse_id IS NULL
    WHERE coalesce(w.eff, g.eff) IS NOT NULL
), pp AS (
    SELECT product_id,
           list({'warehouse_id': warehouse_id, 'in_stock': avail > 0, 'quantity': CAST(avail AS INTEGER), 'effective_price': CAST(price AS DECIMAL(18,2))} ORDER BY warehouse_id, inventory_id) AS warehouse_stock,
           arg_min(price, (warehouse_id, inventory_id)) AS first_price, arg_min(cur, (warehouse_id, inventory_id)) AS first_cur,
           any_value(g_eff) AS g_eff, any_value(g_cur) AS g_cur
    FROM e GROUP BY product_id
), rt AS (
    SELECT product_id, avg(rating) AS rating, count(*) AS review_count FROM product_reviews WHERE status = 'approved' GROUP BY product_id
), docs AS (
    SELECT l.product_id, l.sku, l.name, l.brand, l.category_path,
           CAST(coalesce(pp.g_eff, pp.first_price) AS DECIMAL(18,2)) AS display_price,
           CASE WHEN pp.g_eff IS NOT NULL THEN pp.g_cur ELSE pp.first_cur END AS currency,
           list_bool_or(list_transform(pp.warehouse_stock, lambda x: x.in_stock)) AS in_stock,
           pp.warehouse_stock, rt.rating, CAST(coalesce(rt.review_count, 0) AS BIGINT) AS review_count
    FROM live l JOIN pp USING (product_id) LEFT JOIN rt USING (product_id)
)
SELECT * FROM docs
