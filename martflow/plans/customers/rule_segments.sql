WITH o AS (
    SELECT customer_id, count(*) AS orders, sum(total_amount) AS spend, max(created_at) AS last_at
    FROM shop_orders
    WHERE status NOT IN ('cancelled', 'failed') AND customer_id IS NOT NULL AND currency = 'VND'
      AND created_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
    GROUP BY customer_id
), f AS (
    SELECT s.customer_id, coalesce(o.orders, 0) AS orders, coalesce(o.spend, 0) AS spend,
           floor((epoch_us(TIMESTAMPTZ '2025-07-01 00:00:00+00') - epoch_us(o.last_at)) / 86400000000) AS days_since_last_order,
           floor((epoch_us(TIMESTAMPTZ '2025-07-01 00:00:00+00') - epoch_us(s.created_at)) / 86400000000) AS account_days,
           s.customer_group
    FROM shoppers s LEFT JOIN o USING (customer_id)
    WHERE s.deleted_at IS NULL
), scores AS (
    SELECT customer_id, 'high_value' AS segment,
           (CASE WHEN orders > 5 THEN 40 ELSE 0 END) + (CASE WHEN spend > 10000000 THEN 60 ELSE 0 END) AS score FROM f
    UNION ALL
    SELECT customer_id, 'at_risk',
           (CASE WHEN days_since_last_order > 180 THEN 70 ELSE 0 END) + (CASE WHEN orders > 1 THEN 30 ELSE 0 END) FROM f
    UNION ALL
    SELECT customer_id, 'newcomer', CASE WHEN account_days < 30 THEN 100 ELSE 0 END FROM f
    UNION ALL
    SELECT customer_id, 'vip', CASE WHEN customer_group = 'vip' THEN 100 ELSE 0 END FROM f
), best AS (
    SELECT *, max(score) OVER (PARTITION BY customer_id) AS top FROM scores
)
SELECT customer_id, segment, CAST(score AS INTEGER) AS score FROM best WHERE score = top AND score >= 50
