WITH lines AS (SELECT DISTINCT ON (item_id) * FROM order_lines), j AS (
    SELECT l.*, o.shipping_country AS country, p.category_path[2] AS category
    FROM lines l JOIN shop_orders o USING (order_id) LEFT JOIN catalog_products p ON p.product_id = l.product_id
), r AS (
    SELECT *, CAST((CASE WHEN country = 'VN' THEN 0.10 ELSE 0 END) + (CASE WHEN country = 'VN' AND category = 'Electronics' THEN 0.05 ELSE 0 END)
                 + (CASE WHEN country = 'SG' THEN 0.09 ELSE 0 END) + (CASE WHEN country = 'TH' THEN 0.07 ELSE 0 END) AS DECIMAL(9,6)) AS tax_rate
    FROM j
)
SELECT item_id, tax_rate, CAST(total_price - discount_amount AS DECIMAL(18,2)) AS taxable,
       CAST(round((total_price - discount_amount) * tax_rate, 2) AS DECIMAL(18,2)) AS tax,
       CAST(tax_amount AS DECIMAL(18,2)) AS stored_tax,
       CAST(round((total_price - discount_amount) * tax_rate, 2) AS DECIMAL(18,2)) <> tax_amount AS differs
FROM r
