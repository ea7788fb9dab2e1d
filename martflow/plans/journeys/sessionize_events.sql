WITH ev AS (
    SELECT * REPLACE (lower(trim(event_type)) AS event_type) FROM (
        SELECT * FROM tracking_events WHERE event_id IS NULL
        UNION ALL
        SELECT * EXCLUDE (rn) FROM (
            SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, event_type, user_id, session_id, product_id, category_id, order_id, revenue, quantity, page_url, referrer, user_agent, ip_address, device_type, metadata, occurred_at) AS rn
            FROM tracking_events WHERE event_id IS NOT NULL
        ) WHERE rn = 1
    )
), k AS (
    SELECT *, CASE WHEN user_id IS NOT NULL THEN 'u:' || user_id WHEN session_id IS NOT NULL THEN 's:' || session_id END AS visitor_key FROM ev
), g AS (
    SELECT *, CASE WHEN lag(occurred_at) OVER w IS NULL
                     OR epoch_us(occurred_at) - epoch_us(lag(occurred_at) OVER w) > 1800000000 THEN 1 ELSE 0 END AS new
    FROM k WHERE visitor_key IS NOT NULL
    WINDOW w AS (PARTITION BY visitor_key ORDER BY occurred_at)
), n AS (
    SELECT *, sum(new) OVER (PARTITION BY visitor_key ORDER BY occurred_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_index FROM g
)
SELECT visitor_key, CAST(session_index AS INTEGER) AS session_index, min(occurred_at) AS session_start, max(occurred_at) AS session_end,
       CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE event_type IN ('page_view', 'product_view')) AS BIGINT) AS page_views,
       bool_or(event_type = 'purchase') AS has_purchase,
       CAST(floor((epoch_us(max(occurred_at)) - epoch_us(min(occurred_at))) / 1e6) AS BIGINT) AS duration_seconds
FROM n GROUP BY visitor_key, session_index
