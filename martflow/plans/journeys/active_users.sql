WITH ev AS (
    SELECT * REPLACE (lower(trim(event_type)) AS event_type) FROM (
        SELECT * FROM tracking_events WHERE event_id IS NULL
        UNION ALL
        SELECT * EXCLUDE (rn) FROM (
            SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, event_type, user_id, session_id, product_id, category_id, order_id, revenue, quantity, page_url, referrer, user_agent, ip_address, device_type, metadata, occurred_at) AS rn
            FROM tracking_events WHERE event_id IS NOT NULL
        ) WHERE rn = 1
    )
), d AS (
    SELECT *, CAST(occurred_at AT TIME ZONE 'UTC' AS DATE) AS day FROM ev
), daily AS (
    SELECT day, count(DISTINCT user_id) AS dau,
           count(*) FILTER (WHERE event_type IN ('page_view', 'product_view')) AS page_views
    FROM d GROUP BY day
), sl AS (
    SELECT day, session_id, count(*) AS n, min(occurred_at) AS lo, max(occurred_at) AS hi
    FROM d WHERE session_id IS NOT NULL GROUP BY ALL
), s AS (
    SELECT day, count(*) AS sessions, count(*) FILTER (WHERE n = 1) AS bounced,
           avg((epoch_us(hi) - epoch_us(lo)) / 1e6) AS avg_session_seconds
    FROM sl GROUP BY day
)
SELECT daily.day, CAST(dau AS BIGINT) AS dau, CAST(page_views AS BIGINT) AS page_views,
       CAST(coalesce(sessions, 0) AS BIGINT) AS sessions,
       bounced / nullif(CAST(sessions AS DOUBLE), 0) AS bounce_rate, avg_session_seconds
FROM daily LEFT JOIN s USING (day)
