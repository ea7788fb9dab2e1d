WITH p AS (
    SELECT *, least(base_price, coalesce(sale_price, base_price)) AS eff FROM price_list WHERE is_active AND effective_from <= TIMESTAMPTZ '2025-07-01 00:00:00+00' AND (effective_to IS NULL OR TIMESTAMPTZ '2025-07-01 00:00:00+00' < effective_to)
)
SELECT price_id, product_id, 'below_cost' AS issue, CAST(eff AS DECIMAL(18,2)) AS effective_price, CAST(cost_price AS DECIMAL(18,2)) AS cost_price
FROM p WHERE cost_price IS NOT NULL AND eff < cost_price
UNION ALL
SELECT price_id, product_id, 'low_margin', eff, cost_price FROM p
WHERE cost_price IS NOT NULL AND eff >= cost_price AND CAST(eff - cost_price AS DOUBLE) / nullif(CAST(eff AS DOUBLE), 0) < 0.10
UNION ALL
SELECT price_id, product_id, 'sale_above_base', eff, cost_price FROM p WHERE sale_price > base_price
