WITH s AS (SELECT *, quantity_available - quantity_reserved AS av FROM stock_levels)
SELECT warehouse_id, CAST(sum(quantity_available) AS BIGINT) AS units,
       CAST(sum(quantity_available * unit_cost) AS DECIMAL(18,2)) AS value,
       CAST(sum(quantity_reserved) AS BIGINT) AS reserved, CAST(sum(quantity_on_order) AS BIGINT) AS on_order,
       CAST(count(*) FILTER (WHERE av <= 0) AS BIGINT) AS out_of_stock,
       CAST(count(*) FILTER (WHERE reorder_point IS NOT NULL AND av > 0 AND av <= reorder_point) AS BIGINT) AS low_stock,
       CAST(count(DISTINCT product_id) AS BIGINT) AS products
FROM s GROUP BY ROLLUP (warehouse_id)
