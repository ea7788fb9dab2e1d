WITH o AS (
    SELECT customer_id, CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) AS month, total_amount FROM shop_orders
    WHERE status = 'completed' AND currency = 'VND' AND customer_id IS NOT NULL
), mo AS (
    SELECT customer_id, month, sum(total_amount) AS spend FROM o GROUP BY ALL
), last AS (
    SELECT CAST(max(date_trunc('month', created_at AT TIME ZONE 'UTC')) AS DATE) AS last_month FROM shop_orders
), cal AS (
    SELECT customer_id, CAST(unnest(generate_series(min(month), (SELECT last_month FROM last), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM mo GROUP BY customer_id
), f AS (
    SELECT c.customer_id, c.month, coalesce(mo.spend, 0) AS spend FROM cal c LEFT JOIN mo USING (customer_id, month)
), r AS (
    SELECT *, sum(spend) OVER (PARTITION BY customer_id ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS spend_12m FROM f
), t AS (
    SELECT *, CASE WHEN spend_12m >= 50000000 THEN 'platinum' WHEN spend_12m >= 15000000 THEN 'gold' WHEN spend_12m >= 5000000 THEN 'silver' ELSE 'bronze' END AS new_tier
    FROM r
), u AS (
    SELECT *, coalesce(lag(new_tier) OVER (PARTITION BY customer_id ORDER BY month), 'bronze') AS old_tier FROM t
)
SELECT customer_id, month, CAST(spend_12m AS DECIMAL(18,2)) AS spend_12m, old_tier, new_tier FROM u WHERE old_tier <> new_tier
