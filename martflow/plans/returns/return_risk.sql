WITH pr AS (
    SELECT return_id, arg_min(customer_id, (requested_at, return_line_id)) AS customer_id, min(requested_at) AS requested_at,
           sum(unit_price * quantity) AS value, bool_or(return_reason = 'change_of_mind') AS mind,
           bool_or(condition_received IN ('used', 'damaged')) AS worn
    FROM return_requests GROUP BY return_id
), rate AS (
    SELECT r.customer_id, count(DISTINCT r.order_id) / nullif(CAST((SELECT count(*) FROM shop_orders o WHERE o.customer_id = r.customer_id) AS DOUBLE), 0) AS rate
    FROM return_requests r WHERE r.customer_id IS NOT NULL GROUP BY r.customer_id
), j AS (
    SELECT pr.*, rate.rate,
           (SELECT count(*) FROM pr q WHERE q.customer_id = pr.customer_id AND q.requested_at >= pr.requested_at - INTERVAL 30 DAY
              AND q.requested_at <= pr.requested_at) AS recent
    FROM pr LEFT JOIN rate USING (customer_id)
), s AS (
    SELECT *, CAST(least(
        (CASE WHEN customer_id IS NOT NULL AND rate > 0.3 THEN 30 ELSE 0 END)
      + (CASE WHEN customer_id IS NOT NULL AND recent >= 3 THEN 25 ELSE 0 END)
      + (CASE WHEN value > 5000000 THEN 20 ELSE 0 END)
      + (CASE WHEN mind THEN 10 ELSE 0 END)
      + (CASE WHEN worn THEN 15 ELSE 0 END), 100) AS INTEGER) AS score
    FROM j
)
SELECT return_id, customer_id, CAST(value AS DECIMAL(18,2)) AS value, score,
       CASE WHEN score < 30 THEN 'approve' WHEN score <= 70 THEN 'review' ELSE 'reject' END AS decision
FROM s
