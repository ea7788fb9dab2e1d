SELECT l.item_id, l.order_id, o.status AS order_status, o.customer_id, o.created_at AS ordered_at,
       l.product_id, p.name AS product_name, p.category_path[-1] AS category, p.brand,
       l.warehouse_id, w.name AS warehouse_name, l.quantity, l.unit_price, l.total_price
FROM (SELECT DISTINCT ON (item_id) * FROM order_lines) l
JOIN shop_orders o USING (order_id)
LEFT JOIN catalog_products p ON p.product_id = l.product_id
LEFT JOIN warehouses w ON w.warehouse_id = l.warehouse_id
