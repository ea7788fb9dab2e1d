WITH ev AS (
    SELECT * FROM tracking_events WHERE event_id IS NULL
    UNION ALL
    SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, event_type, user_id, session_id, product_id, category_id, order_id, revenue, quantity, page_url, referrer, user_agent, ip_address, device_type, metadata, occurred_at) AS rn FROM tracking_events WHERE event_id IS NOT NULL) WHERE rn = 1
), evr AS (
    SELECT * FROM ev WHERE occurred_at >= TIMESTAMPTZ '2024-07-01 00:00:00+00' AND occurred_at < TIMESTAMPTZ '2025-07-02 00:00:00+00'
), e AS (
    SELECT g.grain, date_trunc(g.grain, evr.occurred_at) AS period_start,
           count(*) FILTER (WHERE lower(trim(event_type)) IN ('page_view', 'product_view')) AS page_views,
           count(DISTINCT session_id) AS sessions, count(DISTINCT user_id) AS active_users
    FROM evr, (VALUES ('hour'), ('day')) g(grain) GROUP BY ALL
), od AS (
    SELECT g.grain, date_trunc(g.grain, o.created_at) AS period_start,
           count(*) AS orders,
           sum(total_amount) FILTER (WHERE currency = 'VND') AS gmv,
           sum(total_amount) FILTER (WHERE currency = 'VND' AND status NOT IN ('cancelled', 'failed')) AS revenue
    FROM shop_orders o, (VALUES ('hour'), ('day')) g(grain)
    WHERE created_at >= TIMESTAMPTZ '2024-07-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-07-02 00:00:00+00'
    GROUP BY ALL
)
SELECT coalesce(e.grain, od.grain) AS grain, coalesce(e.period_start, od.period_start) AS period_start,
       CAST(coalesce(page_views, 0) AS BIGINT) AS page_views, CAST(coalesce(sessions, 0) AS BIGINT) AS sessions,
       CAST(coalesce(active_users, 0) AS BIGINT) AS active_users, CAST(coalesce(orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(gmv, 0) AS DECIMAL(18,2)) AS gmv, CAST(coalesce(revenue, 0) AS DECIMAL(18,2)) AS revenue
FROM e FULL JOIN od ON e.grain = od.grain AND e.period_start = od.period_start
