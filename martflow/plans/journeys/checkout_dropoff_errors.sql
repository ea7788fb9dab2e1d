WITH ev AS (
    SELECT * REPLACE (lower(trim(event_type)) AS event_type) FROM (
        SELECT * FROM tracking_events WHERE event_id IS NULL
        UNION ALL
        SELECT * EXCLUDE (rn) FROM (
            SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, event_type, user_id, session_id, product_id, category_id, order_id, revenue, quantity, page_url, referrer, user_agent, ip_address, device_type, metadata, occurred_at) AS rn
            FROM tracking_events WHERE event_id IS NOT NULL
        ) WHERE rn = 1
    )
), s AS (
    SELECT * FROM ev WHERE session_id IS NOT NULL
), f AS (
    SELECT session_id, min(occurred_at) AS fc FROM s WHERE event_type = 'checkout' GROUP BY session_id
), later AS (
    SELECT f.session_id, bool_or(s.event_type = 'purchase') AS bought,
           arg_min_null(lower(trim(CASE WHEN json_type(try(CAST(s.metadata AS JSON)), '$.error') = 'VARCHAR'
                                   THEN json_extract_string(try(CAST(s.metadata AS JSON)), '$.error') END)),
                   (s.occurred_at, s.event_id IS NULL, s.event_id)) FILTER (WHERE s.event_type = 'checkout_error') AS error
    FROM f JOIN s ON s.session_id = f.session_id AND s.occurred_at >= f.fc AND s.event_type IN ('purchase', 'checkout_error')
    GROUP BY f.session_id
), dropped AS (
    SELECT f.session_id, coalesce(l.error, 'no_error') AS error
    FROM f LEFT JOIN later l USING (session_id) WHERE NOT coalesce(l.bought, false)
)
SELECT error, CAST(count(*) AS BIGINT) AS sessions, count(*) / CAST(sum(count(*)) OVER () AS DOUBLE) AS share
FROM dropped GROUP BY error
