WITH l AS (
    SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY item_id) AS rn FROM order_lines) WHERE rn = 1
), o AS (
    SELECT order_id, date_trunc('hour', created_at) AS hour FROM shop_orders
    WHERE status NOT IN ('cancelled', 'failed')
)
SELECT l.warehouse_id, o.hour, CAST(count(DISTINCT l.order_id) AS BIGINT) AS orders,
       CAST(sum(l.quantity) AS BIGINT) AS items,
       sum(l.quantity) / 500.0 AS utilization, sum(l.quantity) > 500 AS over_capacity
FROM l JOIN o USING (order_id)
GROUP BY l.warehouse_id, o.hour
