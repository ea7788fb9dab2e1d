WITH lines AS (SELECT DISTINCT ON (item_id) * FROM order_lines), j AS (
    SELECT CAST(date_trunc('month', o.created_at AT TIME ZONE 'UTC') AS DATE) AS month, o.shipping_country, o.shipping_province, o.currency,
           l.total_price - l.discount_amount AS taxable, l.tax_amount, l.order_id
    FROM lines l JOIN shop_orders o USING (order_id) WHERE o.status NOT IN ('cancelled', 'failed')
), r AS (
    SELECT *, CASE WHEN taxable <> 0 THEN CAST(round(CAST(tax_amount AS DECIMAL(38,12)) / CAST(taxable AS DECIMAL(38,12)), 4) AS DECIMAL(9,4)) END AS tax_rate FROM j
)
SELECT month, shipping_country, shipping_province, currency, tax_rate,
       CAST(sum(taxable) AS DECIMAL(18,2)) AS taxable_amount, CAST(sum(tax_amount) AS DECIMAL(18,2)) AS tax_amount,
       CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM r GROUP BY 1, 2, 3, 4, 5
