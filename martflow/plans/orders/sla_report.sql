WITH dev AS (
    SELECT *, try(CAST(data AS JSON)) AS j FROM (
        SELECT * FROM domain_events WHERE event_id IS NULL AND event_type IN ('shipment.created')
        UNION ALL
        SELECT * EXCLUDE (rn) FROM (
            SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, event_type, event_version, source, aggregate_id, sequence_number, event_time, traceparent, data) AS rn
            FROM domain_events WHERE event_id IS NOT NULL AND event_type IN ('shipment.created')
        ) WHERE rn = 1
    )
), s AS (
    SELECT json_extract_string(j, '$.order_id') AS order_key, json_extract_string(j, '$.carrier_name') AS carrier, json_extract_string(j, '$.warehouse_id') AS warehouse_id, event_time, event_id FROM dev
), f AS (
    SELECT order_key, arg_min((carrier, warehouse_id, event_time), (event_time, event_id IS NULL, event_id)) AS x
    FROM s WHERE order_key IS NOT NULL GROUP BY order_key
), j AS (
    SELECT f.x[1] AS carrier, f.x[2] AS warehouse_id, (epoch_us(f.x[3]) - epoch_us(o.created_at)) / 1e6 / 3600.0 AS hours,
           CASE WHEN o.shipping_province IN ('Lao Cai', 'Ha Giang', 'Ca Mau') THEN 48.0 ELSE 24.0 END AS lim
    FROM f JOIN shop_orders o ON CAST(o.order_id AS VARCHAR) = f.order_key
)
SELECT carrier, warehouse_id, CAST(count(*) AS BIGINT) AS shipments,
       CAST(count(*) FILTER (WHERE hours <= lim) AS BIGINT) AS on_time,
       CAST(count(*) FILTER (WHERE hours > 0.8 * lim AND hours <= lim) AS BIGINT) AS warnings,
       CAST(count(*) FILTER (WHERE hours > lim) AS BIGINT) AS breaches,
       count(*) FILTER (WHERE hours <= lim) / CAST(count(*) AS DOUBLE) AS on_time_rate,
       avg(hours) AS avg_hours
FROM j GROUP BY carrier, warehouse_id
