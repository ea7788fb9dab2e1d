WITH s AS (
    SELECT *, quantity_available - quantity_reserved AS available,
           (quantity_available - quantity_reserved) / CAST(reorder_point AS DOUBLE) AS share
    FROM stock_levels
)
SELECT inventory_id, warehouse_id, product_id, 'low_stock' AS alert,
       CASE WHEN reorder_point = 0 OR share <= 0 THEN 'critical' WHEN share <= 0.25 THEN 'high' WHEN share <= 0.5 THEN 'medium' ELSE 'low' END AS priority,
       CAST(available AS INTEGER) AS available
FROM s WHERE reorder_point IS NOT NULL AND available <= reorder_point
UNION ALL
SELECT inventory_id, warehouse_id, product_id, 'out_of_stock', NULL, CAST(available AS INTEGER) FROM s WHERE available <= 0
UNION ALL
SELECT inventory_id, warehouse_id, product_id, 'overstock', NULL, CAST(available AS INTEGER) FROM s WHERE max_stock_level IS NOT NULL AND quantity_available > max_stock_level
UNION ALL
SELECT inventory_id, warehouse_id, product_id, 'expiring', NULL, CAST(available AS INTEGER) FROM s
WHERE expiry_date >= DATE '2025-07-01' AND expiry_date <= DATE '2025-07-01' + INTERVAL 30 DAY
