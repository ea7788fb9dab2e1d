WITH dev AS (
    SELECT *, try(CAST(data AS JSON)) AS j FROM (
        SELECT * FROM domain_events WHERE event_id IS NULL AND event_type IN ('cart.item_added', 'cart.checked_out')
        UNION ALL
        SELECT * EXCLUDE (rn) FROM (
            SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, event_type, event_version, source, aggregate_id, sequence_number, event_time, traceparent, data) AS rn
            FROM domain_events WHERE event_id IS NOT NULL AND event_type IN ('cart.item_added', 'cart.checked_out')
        ) WHERE rn = 1
    )
), c AS (
    SELECT event_type, json_extract_string(j, '$.cart_id') AS cart_id, event_time FROM dev
), added AS (
    SELECT cart_id, max(event_time) AS last_added FROM c WHERE event_type = 'cart.item_added' AND cart_id IS NOT NULL GROUP BY cart_id
), x AS (
    SELECT 'cod_unconfirmed' AS kind, CAST(order_id AS VARCHAR) AS entity_id, created_at + INTERVAL 24 HOUR AS deadline
    FROM shop_orders WHERE payment_method = 'cod' AND status = 'pending'
    UNION ALL
    SELECT 'auto_complete', CAST(order_id AS VARCHAR), delivered_at + INTERVAL 7 DAY FROM shop_orders WHERE status = 'delivered'
    UNION ALL
    SELECT 'idle_cart', cart_id, last_added + INTERVAL 30 DAY FROM added
    WHERE cart_id NOT IN (SELECT cart_id FROM c WHERE event_type = 'cart.checked_out' AND cart_id IS NOT NULL)
)
SELECT kind, entity_id, deadline,
       CAST(floor((epoch_us(TIMESTAMPTZ '2025-07-01 00:00:00+00') - epoch_us(deadline)) / 1e6) AS BIGINT) AS overdue_seconds
FROM x WHERE deadline < TIMESTAMPTZ '2025-07-01 00:00:00+00'
