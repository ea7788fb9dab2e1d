WITH agg AS (
    SELECT customer_id, count(*) AS orders, max(created_at) AS last_order_at
    FROM shop_orders
    WHERE customer_id IS NOT NULL
      AND created_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
    GROUP BY customer_id HAVING count(*) >= 5
)
SELECT a.customer_id, lower(trim(s.email)) AS email, CAST(a.orders AS BIGINT) AS orders, a.last_order_at
FROM agg a LEFT JOIN shoppers s USING (customer_id)
