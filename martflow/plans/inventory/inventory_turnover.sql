WITH lines AS (SELECT DISTINCT ON (item_id) * FROM order_lines), st AS (
    SELECT product_id, avg(unit_cost) AS avg_unit_cost, sum(quantity_available * unit_cost) AS stock_value,
           sum(quantity_available - quantity_reserved) AS available
    FROM stock_levels GROUP BY product_id
), sold AS (
    SELECT l.product_id, sum(l.quantity) AS units FROM lines l JOIN shop_orders o USING (order_id)
    WHERE o.status NOT IN ('cancelled', 'failed') AND o.created_at >= TIMESTAMPTZ '2025-04-01 00:00:00+00' AND o.created_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
    GROUP BY l.product_id
), j AS (
    SELECT st.*, CAST(coalesce(sold.units, 0) AS BIGINT) AS units_sold FROM st LEFT JOIN sold USING (product_id)
)
SELECT product_id, units_sold, units_sold * CAST(avg_unit_cost AS DOUBLE) AS cogs, CAST(stock_value AS DOUBLE) AS stock_value,
       units_sold * CAST(avg_unit_cost AS DOUBLE) / nullif(CAST(stock_value AS DOUBLE), 0) AS turnover,
       available / nullif(units_sold / 91.0, 0) AS days_of_supply
FROM j
