WITH lines AS (SELECT DISTINCT ON (item_id) * FROM order_lines), o AS (
    SELECT order_id, currency, completed_at FROM shop_orders WHERE status = 'completed' AND completed_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00'
), h AS (
    SELECT DISTINCT order_id FROM return_requests WHERE status IN ('requested', 'approved', 'received')
), j AS (
    SELECT l.seller_id, o.currency, l.total_price - l.discount_amount AS gross,
           CASE WHEN h.order_id IS NOT NULL THEN 'held' WHEN o.completed_at + INTERVAL 7 DAY <= TIMESTAMPTZ '2025-07-01 00:00:00+00' THEN 'payable' ELSE 'pending' END AS state
    FROM lines l JOIN o USING (order_id) LEFT JOIN h USING (order_id)
), k AS (
    SELECT *, round(gross * CAST(0.10 AS DECIMAL(9,6)), 2) AS commission, round(gross * CAST(0.02 AS DECIMAL(9,6)), 2) AS fee FROM j
)
SELECT seller_id, currency, CAST(sum(gross) AS DECIMAL(18,2)) AS gross, CAST(sum(commission) AS DECIMAL(18,2)) AS commission,
       CAST(sum(fee) AS DECIMAL(18,2)) AS fee,
       CAST(sum(CASE WHEN state = 'payable' THEN gross - commission - fee ELSE 0 END) AS DECIMAL(18,2)) AS payable_net,
       CAST(sum(CASE WHEN state = 'pending' THEN gross - commission - fee ELSE 0 END) AS DECIMAL(18,2)) AS pending_net,
       CAST(sum(CASE WHEN state = 'held' THEN gross - commission - fee ELSE 0 END) AS DECIMAL(18,2)) AS held_net
FROM k GROUP BY 1, 2
