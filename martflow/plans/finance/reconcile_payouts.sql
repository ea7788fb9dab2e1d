-- Payouts owed and paid per seller, week and currency.
WITH l AS (
  SELECT seller_ledger.* FROM service_records WHERE seller_ledger IS NOT NULL
), p AS (
  SELECT seller_disbursements.* FROM service_records WHERE seller_disbursements IS NOT NULL
), moves AS (
  SELECT seller_id, CAST(date_trunc('week', booked_at) AS DATE) AS week_start, currency,
         CASE kind WHEN 'escrow_released' THEN amount ELSE -amount END AS due, 0 AS paid
  FROM l
  UNION ALL
  SELECT seller_id, week_start, currency, 0, amount FROM p
), s AS (
  SELECT seller_id, week_start, currency, greatest(sum(due), 0) AS owed, sum(paid) AS paid
  FROM moves GROUP BY ALL
)
SELECT *, paid - owed AS difference,
       CASE WHEN paid < owed THEN 'underpaid' WHEN paid > owed THEN 'overpaid' ELSE 'matched' END AS status
FROM s
