WITH dev AS (
    SELECT *, try(CAST(data AS JSON)) AS j FROM (
        SELECT * FROM domain_events WHERE event_id IS NULL AND event_type IN ('order.status_changed')
        UNION ALL
        SELECT * EXCLUDE (rn) FROM (
            SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, event_type, event_version, source, aggregate_id, sequence_number, event_time, traceparent, data) AS rn
            FROM domain_events WHERE event_id IS NOT NULL AND event_type IN ('order.status_changed')
        ) WHERE rn = 1
    )
), r AS (
    SELECT (CASE WHEN json_type(j, '$.order_id') = 'VARCHAR' THEN json_extract_string(j, '$.order_id') END) AS order_id, event_id, (CASE WHEN json_type(j, '$.previous_status') = 'VARCHAR' THEN json_extract_string(j, '$.previous_status') END) AS from_status, (CASE WHEN json_type(j, '$.new_status') = 'VARCHAR' THEN json_extract_string(j, '$.new_status') END) AS to_status,
           event_time AS entered_at, sequence_number FROM dev
), k AS (
    SELECT *, lag(to_status) OVER w AS prior, lead(entered_at) OVER w AS nxt FROM r
    WHERE order_id IS NOT NULL AND from_status IS NOT NULL AND to_status IS NOT NULL
    WINDOW w AS (PARTITION BY order_id ORDER BY entered_at, sequence_number NULLS LAST, event_id NULLS LAST)
)
SELECT order_id, event_id, from_status, to_status, entered_at,
       CAST(floor((epoch_us(nxt) - epoch_us(entered_at)) / 1e6) AS BIGINT) AS seconds_in_state,
       from_status || '>' || to_status IN ('pending>confirmed', 'pending>cancelled', 'pending>failed', 'failed>pending',
           'confirmed>processing', 'confirmed>cancelled', 'processing>shipped', 'processing>cancelled', 'shipped>delivered',
           'delivered>completed', 'delivered>refunded', 'completed>refunded') AS legal,
       prior IS NOT NULL AND prior <> from_status AS chain_break
FROM k
