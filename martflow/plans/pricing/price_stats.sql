WITH live AS (
    SELECT product_id, category_id FROM catalog_products
    WHERE lower(trim(status)) = 'active' AND (deleted_at IS NULL OR deleted_at > TIMESTAMPTZ '2025-07-01 00:00:00+00') AND category_id IS NOT NULL
), g AS (
    SELECT product_id, arg_min((currency, least(base_price, coalesce(sale_price, base_price))), (-epoch_us(effective_from), -price_id)) AS x
    FROM price_list WHERE warehouse_id IS NULL AND is_active AND effective_from <= TIMESTAMPTZ '2025-07-01 00:00:00+00' AND (effective_to IS NULL OR TIMESTAMPTZ '2025-07-01 00:00:00+00' < effective_to) GROUP BY product_id
)
SELECT l.category_id, g.x[1] AS currency, CAST(count(*) AS BIGINT) AS products, avg(CAST(g.x[2] AS DOUBLE)) AS mean_price,
       CAST(min(g.x[2]) AS DECIMAL(18,2)) AS min_price, CAST(max(g.x[2]) AS DECIMAL(18,2)) AS max_price
FROM live l JOIN g USING (product_id) GROUP BY 1, 2
