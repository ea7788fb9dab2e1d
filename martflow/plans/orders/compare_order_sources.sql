WITH dev AS (
    SELECT *, try(CAST(data AS JSON)) AS j FROM (
        SELECT * FROM domain_events WHERE event_id IS NULL AND event_type IN ('order.created')
        UNION ALL
        SELECT * EXCLUDE (rn) FROM (
            SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, event_type, event_version, source, aggregate_id, sequence_number, event_time, traceparent, data) AS rn
            FROM domain_events WHERE event_id IS NOT NULL AND event_type IN ('order.created')
        ) WHERE rn = 1
    )
), e AS (
    SELECT json_extract_string(j, '$.order_id') AS order_id, (CASE WHEN json_type(j, '$.total_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(j, '$.total_amount') AS DECIMAL(38,10)) END) AS t, received_at, event_id FROM dev
), l AS (
    SELECT order_id, CAST(round(arg_min_null(t, (received_at, event_id IS NULL, event_id)), 2) AS DECIMAL(18,2)) AS event_total
    FROM e WHERE order_id IS NOT NULL GROUP BY order_id
), s AS (
    SELECT CAST(order_id AS VARCHAR) AS order_id, total_amount AS table_total FROM shop_orders
), j AS (
    SELECT coalesce(s.order_id, l.order_id) AS order_id, s.table_total, l.event_total,
           CASE WHEN l.order_id IS NULL THEN 'missing_in_events' WHEN s.order_id IS NULL THEN 'missing_in_table'
                WHEN abs(s.table_total - l.event_total) > 0.01 THEN 'total_differs' END AS issue
    FROM s FULL JOIN l ON s.order_id = l.order_id
)
SELECT order_id, issue, CAST(table_total AS DECIMAL(18,2)) AS table_total, event_total FROM j WHERE issue IS NOT NULL
