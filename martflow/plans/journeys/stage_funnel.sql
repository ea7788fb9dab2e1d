WITH ev AS (
    SELECT * REPLACE (lower(trim(event_type)) AS event_type) FROM (
        SELECT * FROM tracking_events WHERE event_id IS NULL
        UNION ALL
        SELECT * EXCLUDE (rn) FROM (
            SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, event_type, user_id, session_id, product_id, category_id, order_id, revenue, quantity, page_url, referrer, user_agent, ip_address, device_type, metadata, occurred_at) AS rn
            FROM tracking_events WHERE event_id IS NOT NULL
        ) WHERE rn = 1
    )
), steps(step_index, step) AS (
    VALUES (1, 'page_view'), (2, 'product_view'), (3, 'add_to_cart'), (4, 'checkout'), (5, 'purchase')
), c AS (
    SELECT s.step_index, s.step, count(DISTINCT ev.session_id) AS sessions
    FROM steps s LEFT JOIN ev ON ev.event_type = s.step AND ev.session_id IS NOT NULL
    GROUP BY ALL
)
SELECT CAST(step_index AS INTEGER) AS step_index, step, CAST(sessions AS BIGINT) AS sessions,
       sessions / nullif(CAST(lag(sessions) OVER (ORDER BY step_index) AS DOUBLE), 0) AS rate_from_previous,
       sessions / nullif(CAST(first(sessions) OVER (ORDER BY step_index) AS DOUBLE), 0) AS rate_from_first
FROM c
