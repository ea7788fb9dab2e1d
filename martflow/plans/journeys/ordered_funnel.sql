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
), dev AS (
    SELECT session_id, coalesce(arg_min_null(device_type, (occurred_at, event_id IS NULL, event_id)), 'unknown') AS device FROM s GROUP BY session_id
), t1 AS (
    SELECT session_id, min(occurred_at) AS t1 FROM s WHERE event_type = 'page_view' GROUP BY session_id
), t2 AS (
    SELECT t1.session_id, min(s.occurred_at) AS t2 FROM t1 JOIN s ON s.session_id = t1.session_id AND s.event_type = 'product_view' AND s.occurred_at >= t1.t1 GROUP BY 1
), t3 AS (
    SELECT t2.session_id, min(s.occurred_at) AS t3 FROM t2 JOIN s ON s.session_id = t2.session_id AND s.event_type = 'add_to_cart' AND s.occurred_at >= t2.t2 GROUP BY 1
), t4 AS (
    SELECT t3.session_id, min(s.occurred_at) AS t4 FROM t3 JOIN s ON s.session_id = t3.session_id AND s.event_type = 'checkout' AND s.occurred_at >= t3.t3 GROUP BY 1
), t5 AS (
    SELECT t4.session_id, min(s.occurred_at) AS t5 FROM t4 JOIN s ON s.session_id = t4.session_id AND s.event_type = 'purchase' AND s.occurred_at >= t4.t4 GROUP BY 1
), ps AS (
    SELECT dev.device, t1, t2, t3, t4, t5 FROM dev
    LEFT JOIN t1 USING (session_id) LEFT JOIN t2 USING (session_id) LEFT JOIN t3 USING (session_id)
    LEFT JOIN t4 USING (session_id) LEFT JOIN t5 USING (session_id)
), agg AS (
    SELECT device, count(t1) AS n1, count(t2) AS n2, count(t3) AS n3, count(t4) AS n4, count(t5) AS n5,
           avg((epoch_us(t2) - epoch_us(t1)) / 1e6) AS a2, avg((epoch_us(t3) - epoch_us(t2)) / 1e6) AS a3,
           avg((epoch_us(t4) - epoch_us(t3)) / 1e6) AS a4, avg((epoch_us(t5) - epoch_us(t4)) / 1e6) AS a5
    FROM ps GROUP BY device
)
SELECT device, 1 AS step_index, 'page_view' AS step, CAST(n1 AS BIGINT) AS sessions, CAST(NULL AS DOUBLE) AS conversion, CAST(NULL AS DOUBLE) AS avg_seconds_from_previous FROM agg
UNION ALL SELECT device, 2, 'product_view', n2, n2 / nullif(CAST(n1 AS DOUBLE), 0), a2 FROM agg
UNION ALL SELECT device, 3, 'add_to_cart', n3, n3 / nullif(CAST(n2 AS DOUBLE), 0), a3 FROM agg
UNION ALL SELECT device, 4, 'checkout', n4, n4 / nullif(CAST(n3 AS DOUBLE), 0), a4 FROM agg
UNION ALL SELECT device, 5, 'purchase', n5, n5 / nullif(CAST(n4 AS DOUBLE), 0), a5 FROM agg
