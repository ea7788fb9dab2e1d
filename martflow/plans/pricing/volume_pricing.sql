WITH lines AS (SELECT DISTINCT ON (item_id) * FROM order_lines), b AS (
    SELECT item_id, quantity, unit_price,
           CASE WHEN quantity >= 50 THEN 3 WHEN quantity >= 10 THEN 2 WHEN quantity >= 1 THEN 1 ELSE 0 END AS band,
           CASE WHEN quantity >= 50 THEN 0.80 WHEN quantity >= 10 THEN 0.90 WHEN quantity >= 1 THEN 1.00 END AS factor
    FROM lines
)
SELECT item_id, quantity, CAST(band AS INTEGER) AS band,
       CAST(round(unit_price * CAST(factor AS DECIMAL(5,4)), 2) AS DECIMAL(18,2)) AS volume_unit_price,
       CAST(round(unit_price * CAST(factor AS DECIMAL(5,4)), 2) * quantity AS DECIMAL(18,2)) AS volume_total
FROM b
