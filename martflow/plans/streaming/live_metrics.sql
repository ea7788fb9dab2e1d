WITH ot AS (
    SELECT * FROM tracking_events WHERE epoch_us(received_at) - epoch_us(occurred_at) <= 172800000000
), ev AS (
    SELECT * REPLACE (lower(trim(event_type)) AS event_type) FROM (
        SELECT * FROM ot WHERE event_id IS NULL
        UNION ALL
        SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, event_type, user_id, session_id, product_id, category_id, order_id, revenue, quantity, page_url, referrer, user_agent, ip_address, device_type, metadata, occurred_at) AS rn FROM ot WHERE event_id IS NOT NULL) WHERE rn = 1
    )
)
SELECT CAST(occurred_at AT TIME ZONE 'UTC' AS DATE) AS day,
       CAST(coalesce(sum(revenue) FILTER (WHERE event_type = 'purchase'), 0) AS DECIMAL(18,2)) AS gmv,
       CAST(count(DISTINCT order_id) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE event_type IN ('page_view', 'product_view')) AS BIGINT) AS page_views,
       CAST(count(DISTINCT session_id) AS BIGINT) AS sessions,
       count(DISTINCT order_id) FILTER (WHERE event_type = 'purchase') / nullif(CAST(count(DISTINCT session_id) AS DOUBLE), 0) AS conversion
FROM ev GROUP BY 1
