WITH red AS (
    SELECT order_id, upper(trim(coupon_code)) AS coupon_code, created_at,
           coalesce(CAST(customer_id AS VARCHAR), 'g:' || lower(trim(guest_email)), 'o:' || CAST(order_id AS VARCHAR)) AS cust
    FROM shop_orders WHERE coupon_code IS NOT NULL AND trim(coupon_code) <> '' AND status <> 'failed'
), r AS (
    SELECT *, row_number() OVER (PARTITION BY coupon_code, cust ORDER BY created_at, order_id) AS cust_rank FROM red
), acc AS (
    SELECT * FROM (
        SELECT order_id, coupon_code, cust, row_number() OVER (PARTITION BY coupon_code ORDER BY created_at, order_id) AS use_number
        FROM r WHERE cust_rank <= 1
    ) WHERE use_number <= 1000
), ca AS (
    SELECT coupon_code, cust, count(*) AS n_acc FROM acc GROUP BY ALL
)
SELECT r.order_id, r.coupon_code, a.use_number IS NOT NULL AS accepted,
       CASE WHEN a.use_number IS NOT NULL THEN NULL
            WHEN r.cust_rank > 1 AND coalesce(ca.n_acc, 0) >= 1 THEN 'per_customer' ELSE 'total' END AS reason,
       CAST(a.use_number AS INTEGER) AS use_number
FROM r LEFT JOIN acc a USING (order_id) LEFT JOIN ca ON ca.coupon_code = r.coupon_code AND ca.cust = r.cust
