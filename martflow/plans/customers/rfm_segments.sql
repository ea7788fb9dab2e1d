WITH base AS (
    SELECT customer_id, max(created_at) AS last_at, count(*) AS frequency, sum(total_amount) AS monetary
    FROM shop_orders
    WHERE status NOT IN ('cancelled', 'failed') AND customer_id IS NOT NULL AND currency = 'VND'
      AND created_at >= TIMESTAMPTZ '2024-07-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
    GROUP BY customer_id
), b AS (
    SELECT *, CAST(floor((epoch_us(TIMESTAMPTZ '2025-07-01 00:00:00+00') - epoch_us(last_at)) / 86400000000) AS INTEGER) AS recency FROM base
), cd AS (
    SELECT recency, frequency, monetary,
           cume_dist() OVER (ORDER BY recency) AS cr,
           cume_dist() OVER (ORDER BY frequency) AS cf,
           cume_dist() OVER (ORDER BY monetary) AS cm
    FROM b
), cuts AS (
    SELECT [min(recency) FILTER (WHERE cr >= 0.2), min(recency) FILTER (WHERE cr >= 0.4), min(recency) FILTER (WHERE cr >= 0.6), min(recency) FILTER (WHERE cr >= 0.8)] AS rc,
           [min(frequency) FILTER (WHERE cf >= 0.2), min(frequency) FILTER (WHERE cf >= 0.4), min(frequency) FILTER (WHERE cf >= 0.6), min(frequency) FILTER (WHERE cf >= 0.8)] AS fc,
           [min(monetary) FILTER (WHERE cm >= 0.2), min(monetary) FILTER (WHERE cm >= 0.4), min(monetary) FILTER (WHERE cm >= 0.6), min(monetary) FILTER (WHERE cm >= 0.8)] AS mc
    FROM cd
), scored AS (
    SELECT b.customer_id, b.recency, CAST(b.frequency AS BIGINT) AS frequency, CAST(b.monetary AS DECIMAL(18,2)) AS monetary,
           CAST(5 - len(list_filter(rc, lambda x: x < b.recency)) AS INTEGER) AS r,
           CAST(1 + len(list_filter(fc, lambda x: x < b.frequency)) AS INTEGER) AS f,
           CAST(1 + len(list_filter(mc, lambda x: x < b.monetary)) AS INTEGER) AS m
    FROM b, cuts
)
SELECT *, CASE
    WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'Champions'
    WHEN r >= 3 AND f >= 3 THEN 'Loyal'
    WHEN r >= 4 AND f = 1 THEN 'New'
    WHEN r >= 4 AND f >= 2 AND m <= 2 THEN 'Potential'
    WHEN r <= 2 AND f >= 3 THEN 'At-risk'
    WHEN r = 1 AND f = 1 THEN 'Lost'
    ELSE 'Other' END AS segment
FROM scored
