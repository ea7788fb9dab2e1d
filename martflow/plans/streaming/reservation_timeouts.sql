WITH dev AS (
    SELECT *, try(CAST(data AS JSON)) AS j FROM (
        SELECT * FROM domain_events WHERE event_id IS NULL AND event_type IN ('inventory.reserved', 'payment.processed')
        UNION ALL
        SELECT * EXCLUDE (rn) FROM (
            SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, event_type, event_version, source, aggregate_id, sequence_number, event_time, traceparent, data) AS rn
            FROM domain_events WHERE event_id IS NOT NULL AND event_type IN ('inventory.reserved', 'payment.processed')
        ) WHERE rn = 1
    )
), r0 AS (
    SELECT (CASE WHEN json_type(j, '$.reservation_id') = 'VARCHAR' THEN json_extract_string(j, '$.reservation_id') END) AS reservation_id, (CASE WHEN json_type(j, '$.order_id') = 'VARCHAR' THEN json_extract_string(j, '$.order_id') END) AS order_id, event_time, event_id FROM dev WHERE event_type = 'inventory.reserved'
), r AS (
    SELECT reservation_id, arg_min(order_id, (event_time, event_id IS NULL, event_id)) AS order_id, min(event_time) AS reserved_at
    FROM r0 WHERE reservation_id IS NOT NULL AND order_id IS NOT NULL GROUP BY reservation_id
), p AS (
    SELECT (CASE WHEN json_type(j, '$.order_id') = 'VARCHAR' THEN json_extract_string(j, '$.order_id') END) AS order_id, event_time AS paid_at FROM dev WHERE event_type = 'payment.processed' AND (CASE WHEN json_type(j, '$.status') = 'VARCHAR' THEN json_extract_string(j, '$.status') END) IN ('captured', 'authorized')
)
SELECT reservation_id, order_id, reserved_at, reserved_at + INTERVAL 30 MINUTE AS expires_at,
       EXISTS (SELECT 1 FROM p WHERE p.order_id = r.order_id AND p.paid_at > r.reserved_at + INTERVAL 30 MINUTE) AS paid_later
FROM r WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.order_id = r.order_id AND p.paid_at >= r.reserved_at AND p.paid_at <= r.reserved_at + INTERVAL 30 MINUTE)
