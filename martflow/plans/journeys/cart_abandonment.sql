WITH ev AS (
    SELECT * REPLACE (lower(trim(event_type)) AS event_type) FROM (
        SELECT * FROM tracking_events WHERE event_id IS NULL
        UNION ALL
        SELECT * EXCLUDE (rn) FROM (
            SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, event_type, user_id, session_id, product_id, category_id, order_id, revenue, quantity, page_url, referrer, user_agent, ip_address, device_type, metadata, occurred_at) AS rn
            FROM tracking_events WHERE event_id IS NOT NULL
        ) WHERE rn = 1
    )
), adds AS (
    SELECT * FROM ev WHERE event_type = 'add_to_cart' AND session_id IS NOT NULL
), carts AS (
    SELECT session_id, min(occurred_at) AS first_add_at,
           arg_min(user_id, (occurred_at, event_id IS NULL, event_id)) FILTER (WHERE user_id IS NOT NULL) AS user_id,
           list_sort(list(DISTINCT product_id) FILTER (WHERE product_id IS NOT NULL)) AS products
    FROM adds GROUP BY session_id
), p AS (
    SELECT * FROM ev WHERE event_type = 'purchase'
)
SELECT c.session_id, c.user_id, c.first_add_at, coalesce(c.products, []) AS products,
       NOT EXISTS (
           SELECT 1 FROM p
           WHERE ((c.user_id IS NOT NULL AND p.user_id = c.user_id) OR (c.user_id IS NULL AND p.session_id = c.session_id))
             AND p.occurred_at >= c.first_add_at AND p.occurred_at <= c.first_add_at + INTERVAL 24 HOUR
       ) AS abandoned
FROM carts c
