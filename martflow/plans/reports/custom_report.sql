WITH l AS (
    SELECT order_id, sum(quantity) AS units FROM (
        SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY item_id) AS rn FROM order_lines) WHERE rn = 1
    ) GROUP BY order_id
)
SELECT o.channel, CAST(date_trunc('month', o.created_at) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(o.total_amount) AS DECIMAL(18, 2)) AS revenue,
       CAST(coalesce(sum(l.units), 0) AS BIGINT) AS units,
       avg(CAST(o.total_amount AS DOUBLE)) AS average_order_value
FROM shop_orders o LEFT JOIN l USING (order_id)
WHERE o.status NOT IN ('cancelled', 'failed')
GROUP BY 1, 2
