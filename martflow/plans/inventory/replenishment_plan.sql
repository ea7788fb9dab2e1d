WITH lines AS (SELECT DISTINCT ON (item_id) * FROM order_lines), d AS (
    SELECT l.product_id, l.warehouse_id, sum(l.quantity) AS units FROM lines l JOIN shop_orders o USING (order_id)
    WHERE o.status NOT IN ('cancelled', 'failed') AND o.created_at >= TIMESTAMPTZ '2025-04-02 00:00:00+00' AND o.created_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
    GROUP BY ALL
), j AS (
    SELECT s.*, coalesce(d.units, 0) / 90.0 AS daily_demand FROM stock_levels s LEFT JOIN d USING (product_id, warehouse_id)
)
SELECT inventory_id, daily_demand, 7 * daily_demand AS safety_stock, 7 * daily_demand + 7 * daily_demand AS reorder_point,
       CASE WHEN daily_demand = 0 OR unit_cost = 0 THEN NULL
            ELSE CAST(greatest(ceil(sqrt(2.0 * daily_demand * 365.0 * 500000.0 / (0.25 * CAST(unit_cost AS DOUBLE)))), 1) AS BIGINT) END AS order_qty,
       (quantity_available - quantity_reserved + quantity_on_order) <= 7 * daily_demand + 7 * daily_demand AS needs_order
FROM j
