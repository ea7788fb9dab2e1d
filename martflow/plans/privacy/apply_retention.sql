WITH a AS (
    SELECT max(t) AS as_of FROM (
        SELECT occurred_at AS t FROM tracking_events
        UNION ALL SELECT event_time FROM domain_events
        UNION ALL SELECT created_at FROM shop_orders
    )
)
SELECT 'tracking_events' AS source, event_id AS row_ref, 'delete' AS action, occurred_at AS row_time
FROM tracking_events, a WHERE occurred_at < a.as_of - INTERVAL 90 DAYS AND event_id IS NOT NULL
UNION ALL
SELECT 'cart_events', event_id, 'delete', event_time
FROM domain_events, a WHERE event_type IN ('cart.item_added', 'cart.checked_out') AND event_time < a.as_of - INTERVAL 30 DAYS
UNION ALL
SELECT 'shop_orders', CAST(order_id AS VARCHAR), 'archive', created_at
FROM shop_orders, a WHERE created_at < a.as_of - INTERVAL 2 YEARS
