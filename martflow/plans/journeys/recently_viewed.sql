WITH ev AS (
    SELECT * REPLACE (lower(trim(event_type)) AS event_type) FROM (
        SELECT * FROM tracking_events WHERE event_id IS NULL
        UNION ALL
        SELECT * EXCLUDE (rn) FROM (
            SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, event_type, user_id, session_id, product_id, category_id, order_id, revenue, quantity, page_url, referrer, user_agent, ip_address, device_type, metadata, occurred_at) AS rn
            FROM tracking_events WHERE event_id IS NOT NULL
        ) WHERE rn = 1
    )
), v AS (
    SELECT user_id, product_id, max(occurred_at) AS last_viewed_at FROM ev
    WHERE event_type = 'product_view' AND user_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY last_viewed_at DESC, product_id) AS rank FROM v
)
SELECT user_id, CAST(rank AS INTEGER) AS rank, product_id, last_viewed_at FROM r WHERE rank <= 10
