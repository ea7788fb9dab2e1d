WITH lines AS (SELECT DISTINCT ON (item_id) * FROM order_lines), ld AS (
    SELECT order_id, sum(discount_amount) AS line_discount FROM lines GROUP BY order_id
)
SELECT upper(trim(o.coupon_code)) AS coupon_code, o.currency, CAST(count(*) AS BIGINT) AS uses,
       CAST(count(DISTINCT o.customer_id) AS BIGINT) AS customers,
       CAST(sum(o.discount_amount - coalesce(ld.line_discount, 0)) AS DECIMAL(18,2)) AS voucher_discount,
       CAST(sum(o.total_amount) AS DECIMAL(18,2)) AS gmv,
       CAST(sum(CASE WHEN o.status NOT IN ('cancelled', 'failed') THEN o.total_amount ELSE 0 END) AS DECIMAL(18,2)) AS revenue
FROM shop_orders o LEFT JOIN ld USING (order_id)
WHERE o.coupon_code IS NOT NULL AND trim(o.coupon_code) <> ''
GROUP BY 1, 2
