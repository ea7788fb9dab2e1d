WITH lines AS (SELECT DISTINCT ON (item_id) * FROM order_lines), p AS (
    SELECT order_id, warehouse_id, count(*) AS lines, sum(quantity) AS units, sum(total_price - discount_amount) AS value FROM lines GROUP BY ALL
), j AS (
    SELECT p.*, o.payment_method, CAST(o.total_amount * 100 AS BIGINT) AS tc,
           sum(p.value) OVER (PARTITION BY p.order_id) AS ov, count(*) OVER (PARTITION BY p.order_id) AS np
    FROM p JOIN shop_orders o USING (order_id)
), e AS (
    SELECT *, CASE WHEN ov = 0 THEN CAST(tc AS DECIMAL(38,10)) / np ELSE CAST(tc AS DECIMAL(38,10)) * value / ov END AS exact FROM j
), f AS (
    SELECT *, CAST(floor(exact) AS BIGINT) AS fc, exact - floor(exact) AS rem FROM e
), g AS (
    SELECT *, tc - sum(fc) OVER (PARTITION BY order_id) AS lft, row_number() OVER (PARTITION BY order_id ORDER BY rem DESC, warehouse_id) AS rk FROM f
)
SELECT order_id, warehouse_id, CAST(lines AS BIGINT) AS lines, CAST(units AS BIGINT) AS units, CAST(value AS DECIMAL(18,2)) AS value,
       CAST(CASE WHEN payment_method = 'cod' THEN (fc + CASE WHEN rk <= lft THEN 1 ELSE 0 END) / 100.0 ELSE 0 END AS DECIMAL(18,2)) AS cod_amount
FROM g
