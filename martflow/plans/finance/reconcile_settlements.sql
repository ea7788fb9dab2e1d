WITH p AS (
    SELECT gateway_transaction_id, sum(amount) AS payment_amount FROM payments
    WHERE status IN ('captured', 'partially_refunded', 'refunded') AND gateway_transaction_id IS NOT NULL GROUP BY 1
), s AS (
    SELECT gateway_transaction_id, sum(settled_amount) AS settled_amount, count(*) AS line_count FROM settlements GROUP BY 1
)
SELECT coalesce(p.gateway_transaction_id, s.gateway_transaction_id) AS gateway_transaction_id,
       CAST(p.payment_amount AS DECIMAL(18,2)) AS payment_amount, CAST(s.settled_amount AS DECIMAL(18,2)) AS settled_amount,
       CAST(coalesce(s.settled_amount, 0) - coalesce(p.payment_amount, 0) AS DECIMAL(18,2)) AS difference,
       CAST(coalesce(s.line_count, 0) AS BIGINT) AS line_count,
       CASE WHEN p.payment_amount IS NOT NULL AND s.settled_amount IS NOT NULL AND p.payment_amount = s.settled_amount THEN 'matched'
            WHEN p.payment_amount IS NOT NULL AND s.settled_amount IS NOT NULL THEN 'amount_mismatch'
            WHEN s.settled_amount IS NOT NULL THEN 'gateway_only' ELSE 'pending_settlement' END AS status
FROM p FULL JOIN s ON p.gateway_transaction_id = s.gateway_transaction_id
