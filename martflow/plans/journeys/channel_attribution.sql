WITH ev AS (
    SELECT * REPLACE (lower(trim(event_type)) AS event_type) FROM (
        SELECT * FROM tracking_events WHERE event_id IS NULL
        UNION ALL
        SELECT * EXCLUDE (rn) FROM (
            SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, event_type, user_id, session_id, product_id, category_id, order_id, revenue, quantity, page_url, referrer, user_agent, ip_address, device_type, metadata, occurred_at) AS rn
            FROM tracking_events WHERE event_id IS NOT NULL
        ) WHERE rn = 1
    )
), u AS (
    SELECT * FROM ev WHERE user_id IS NOT NULL
), touch AS (
    SELECT user_id, occurred_at AS tp_at, event_id AS tp_id,
           lower(trim(CASE WHEN json_type(try(CAST(metadata AS JSON)), '$.utm_source') = 'VARCHAR'
                           THEN json_extract_string(try(CAST(metadata AS JSON)), '$.utm_source') END)) AS source
    FROM u
), t AS (
    SELECT * FROM touch WHERE source IS NOT NULL AND source <> ''
), conv AS (
    SELECT order_id, user_id, occurred_at AS conv_at, CAST(revenue AS DOUBLE) AS revenue FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY occurred_at, event_id) AS rn
        FROM u WHERE event_type = 'purchase' AND order_id IS NOT NULL
    ) WHERE rn = 1
), pairs AS (
    SELECT c.order_id, t.source, t.tp_at, t.tp_id FROM conv c JOIN t
      ON t.user_id = c.user_id AND t.tp_at >= c.conv_at - INTERVAL 30 DAY AND t.tp_at <= c.conv_at
), pc AS (
    SELECT order_id, arg_min(source, (tp_at, tp_id IS NULL, tp_id)) AS first, arg_max(source, (tp_at, tp_id IS NULL, tp_id)) AS last, count(*) AS n
    FROM pairs GROUP BY order_id
), credits AS (
    SELECT 'first' AS model, coalesce(pc.first, 'none') AS source, 1.0 AS credit, c.revenue FROM conv c LEFT JOIN pc USING (order_id)
    UNION ALL
    SELECT 'last', coalesce(pc.last, 'none'), 1.0, c.revenue FROM conv c LEFT JOIN pc USING (order_id)
    UNION ALL
    SELECT 'linear', 'none', 1.0, c.revenue FROM conv c LEFT JOIN pc USING (order_id) WHERE pc.n IS NULL
    UNION ALL
    SELECT 'linear', p.source, count(*) / max(pc.n), max(c.revenue)
    FROM pairs p JOIN pc USING (order_id) JOIN conv c USING (order_id) GROUP BY p.order_id, p.source
)
SELECT model, source, sum(credit) AS conversions, sum(credit * revenue) AS revenue FROM credits GROUP BY model, source
