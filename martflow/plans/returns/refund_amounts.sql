WITH c AS (
    SELECT return_line_id, order_id,
           CAST(round(unit_price * quantity * CAST(
               CASE WHEN return_type = 'exchange' THEN 0.0
                    WHEN return_reason IN ('defective', 'wrong_item', 'damaged', 'not_as_described') THEN 1.0
                    ELSE (CASE condition_received WHEN 'used' THEN 0.7 WHEN 'damaged' THEN 0.5 ELSE 1.0 END)
                         * (CASE WHEN return_reason = 'change_of_mind' THEN 0.85 ELSE 1.0 END) END AS DECIMAL(9,6)), 2) AS DECIMAL(18,2)) AS computed
    FROM return_requests
), cap AS (
    SELECT order_id, sum(amount) AS captured FROM payments WHERE status IN ('captured', 'partially_refunded', 'refunded') GROUP BY order_id
), k AS (
    SELECT c.*, greatest(coalesce(cap.captured, 0), 0) AS cp,
           sum(computed) OVER (PARTITION BY c.order_id ORDER BY return_line_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS upto
    FROM c LEFT JOIN cap USING (order_id)
), r AS (
    SELECT *, CAST(greatest(least(cp, upto) - least(cp, upto - computed), 0) AS DECIMAL(18,2)) AS refund FROM k
)
SELECT return_line_id, order_id, computed, refund, refund < computed AS capped FROM r
