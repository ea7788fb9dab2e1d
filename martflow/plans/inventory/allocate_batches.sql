WITH lines AS (SELECT DISTINCT ON (item_id) * FROM order_lines), dem AS (
    SELECT l.product_id, l.warehouse_id, l.item_id, CAST(l.quantity AS BIGINT) AS need, o.created_at
    FROM lines l JOIN shop_orders o USING (order_id)
    WHERE l.quantity > 0 AND o.status IN ('pending', 'confirmed', 'processing')
), d AS (
    SELECT *, sum(need) OVER (PARTITION BY product_id, warehouse_id ORDER BY created_at, item_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS d_hi FROM dem
), sup AS (
    SELECT product_id, warehouse_id, inventory_id, expiry_date, CAST(greatest(quantity_available - quantity_reserved, 0) AS BIGINT) AS have
    FROM stock_levels WHERE expiry_date IS NULL OR expiry_date >= DATE '2025-07-01'
), s AS (
    SELECT *, sum(have) OVER (PARTITION BY product_id, warehouse_id ORDER BY expiry_date NULLS LAST, inventory_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s_hi FROM sup
), alloc AS (
    SELECT d.item_id, s.inventory_id, least(d.d_hi, s.s_hi) - greatest(d.d_hi - d.need, s.s_hi - s.have) AS quantity
    FROM d JOIN s ON d.product_id = s.product_id AND d.warehouse_id = s.warehouse_id
      AND d.d_hi - d.need < s.s_hi AND s.s_hi - s.have < d.d_hi
)
SELECT item_id, inventory_id, CAST(quantity AS BIGINT) AS quantity FROM alloc WHERE quantity > 0
UNION ALL
SELECT d.item_id, NULL, CAST(d.need - coalesce(sum(a.quantity) FILTER (WHERE a.quantity > 0), 0) AS BIGINT)
FROM d LEFT JOIN alloc a USING (item_id) GROUP BY d.item_id, d.need
HAVING d.need - coalesce(sum(a.quantity) FILTER (WHERE a.quantity > 0), 0) > 0
