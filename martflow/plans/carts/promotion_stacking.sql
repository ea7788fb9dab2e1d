-- One combined discount per cart: by priority until one stops, the better of sum and single.
WITH d AS (
  SELECT cart_discounts.* FROM service_records WHERE cart_discounts IS NOT NULL
), l AS (
  SELECT cart_lines.cart_id AS cart_id, sum(cart_lines.unit_price * cart_lines.quantity) AS amount
  FROM service_records WHERE cart_lines IS NOT NULL AND cart_lines.quantity > 0 GROUP BY 1
), taken AS (
  SELECT * FROM d WHERE NOT EXISTS (
    SELECT 1 FROM d e WHERE e.cart_id = d.cart_id AND e.stops_further
      AND (e.priority > d.priority OR (e.priority = d.priority AND e.cart_discount_id < d.cart_discount_id)))
), s AS (
  SELECT cart_id, coalesce(sum(amount) FILTER (is_stackable), 0) AS stackable_total,
         coalesce(max(amount) FILTER (NOT is_stackable), 0) AS best_single
  FROM taken GROUP BY cart_id
)
SELECT s.cart_id, coalesce(l.amount, 0) AS cart_amount, stackable_total, best_single,
       least(greatest(stackable_total, best_single), coalesce(l.amount, 0)) AS discount
FROM s LEFT JOIN l USING (cart_id)
