WITH lines AS (SELECT DISTINCT ON (item_id) * FROM order_lines), s AS (
    SELECT order_id, sum(total_price) AS lt, sum(tax_amount) AS tx FROM lines GROUP BY order_id
), j AS (
    SELECT o.order_id, o.total_amount, s.lt, s.tx, s.lt - o.discount_amount + s.tx + o.shipping_amount AS expected_total
    FROM shop_orders o LEFT JOIN s USING (order_id)
)
SELECT order_id, CAST(total_amount AS DECIMAL(18,2)) AS total_amount, CAST(expected_total AS DECIMAL(18,2)) AS expected_total,
       CAST(total_amount - expected_total AS DECIMAL(18,2)) AS difference,
       CASE WHEN lt IS NULL THEN 'no_lines' WHEN tx <> 0 AND total_amount - expected_total = tx THEN 'double_tax' ELSE 'mismatch' END AS issue
FROM j WHERE lt IS NULL OR total_amount <> expected_total
