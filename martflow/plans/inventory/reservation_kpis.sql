WITH dev AS (
    SELECT *, try(CAST(data AS JSON)) AS j FROM (
        SELECT * FROM domain_events WHERE event_id IS NULL AND event_type IN ('inventory.reserved', 'payment.processed', 'order.status_changed')
        UNION ALL
        SELECT * EXCLUDE (rn) FROM (
            SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, event_type, event_version, source, aggregate_id, sequence_number, event_time, traceparent, data) AS rn
            FROM domain_events WHERE event_id IS NOT NULL AND event_type IN ('inventory.reserved', 'payment.processed', 'order.status_changed')
        ) WHERE rn = 1
    )
), ok AS (
    SELECT * FROM dev WHERE json_type(j) = 'OBJECT'
), r0 AS (
    SELECT (CASE WHEN json_type(j, '$.reservation_id') = 'VARCHAR' THEN json_extract_string(j, '$.reservation_id') END) AS reservation_id, (CASE WHEN json_type(j, '$.order_id') = 'VARCHAR' THEN json_extract_string(j, '$.order_id') END) AS order_id, event_time, event_id
    FROM ok WHERE event_type = 'inventory.reserved'
), res AS (
    SELECT reservation_id, arg_min(order_id, (event_time, event_id IS NULL, event_id)) AS order_id, min(event_time) AS reserved_at
    FROM r0 WHERE reservation_id IS NOT NULL AND order_id IS NOT NULL GROUP BY reservation_id
), pays AS (
    SELECT (CASE WHEN json_type(j, '$.order_id') = 'VARCHAR' THEN json_extract_string(j, '$.order_id') END) AS order_id, event_time AS paid_at FROM ok WHERE event_type = 'payment.processed' AND (CASE WHEN json_type(j, '$.status') = 'VARCHAR' THEN json_extract_string(j, '$.status') END) IN ('captured', 'authorized')
), canc AS (
    SELECT (CASE WHEN json_type(j, '$.order_id') = 'VARCHAR' THEN json_extract_string(j, '$.order_id') END) AS order_id, event_time AS cancelled_at FROM ok WHERE event_type = 'order.status_changed' AND (CASE WHEN json_type(j, '$.new_status') = 'VARCHAR' THEN json_extract_string(j, '$.new_status') END) = 'cancelled'
), x AS (
    SELECT r.*,
           (SELECT min(p.paid_at) FROM pays p WHERE p.order_id = r.order_id AND p.paid_at >= r.reserved_at AND p.paid_at <= r.reserved_at + INTERVAL 30 MINUTE) AS confirmed_at,
           EXISTS (SELECT 1 FROM canc c WHERE c.order_id = r.order_id AND c.cancelled_at >= r.reserved_at AND c.cancelled_at <= r.reserved_at + INTERVAL 30 MINUTE) AS released
    FROM res r
), y AS (
    SELECT *, CASE WHEN confirmed_at IS NOT NULL THEN 'confirmed' WHEN released THEN 'released' ELSE 'expired' END AS state FROM x
)
SELECT CAST(reserved_at AT TIME ZONE 'UTC' AS DATE) AS day, CAST(count(*) AS BIGINT) AS created,
       CAST(count(*) FILTER (WHERE state = 'confirmed') AS BIGINT) AS confirmed,
       CAST(count(*) FILTER (WHERE state = 'released') AS BIGINT) AS released,
       CAST(count(*) FILTER (WHERE state = 'expired') AS BIGINT) AS expired,
       count(*) FILTER (WHERE state = 'confirmed') / CAST(count(*) AS DOUBLE) AS conversion,
       count(*) FILTER (WHERE state = 'expired') / CAST(count(*) AS DOUBLE) AS expiry_rate,
       avg((epoch_us(confirmed_at) - epoch_us(reserved_at)) / 1e6) AS avg_confirm_seconds
FROM y GROUP BY 1
