WITH ot AS (
    SELECT * FROM tracking_events WHERE epoch_us(received_at) - epoch_us(occurred_at) <= 172800000000
), ev AS (
    SELECT * REPLACE (lower(trim(event_type)) AS event_type) FROM (
        SELECT * FROM ot WHERE event_id IS NULL
        UNION ALL
        SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, event_type, user_id, session_id, product_id, category_id, order_id, revenue, quantity, page_url, referrer, user_agent, ip_address, device_type, metadata, occurred_at) AS rn FROM ot WHERE event_id IS NOT NULL) WHERE rn = 1
    )
), t AS (
    SELECT make_timestamptz((epoch_us(occurred_at) // 900000000) * 900000000) AS window_start,
           CAST(coalesce(sum(revenue) FILTER (WHERE event_type = 'purchase'), 0) AS DOUBLE) AS gmv,
           count(*) FILTER (WHERE event_type = 'search') AS searches,
           count(*) FILTER (WHERE event_type = 'search' AND TRY_CAST(json_extract(try(CAST(metadata AS JSON)), '$.results') AS DOUBLE) = 0) AS zero,
           count(*) FILTER (WHERE event_type = 'checkout') AS checkouts,
           count(*) FILTER (WHERE event_type = 'checkout_error') AS errors
    FROM ev GROUP BY 1
), pe AS (
    SELECT * FROM domain_events WHERE event_type = 'payment.processed' AND epoch_us(received_at) - epoch_us(event_time) <= 172800000000
), pd AS (
    SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, event_type, event_version, source, aggregate_id, sequence_number, event_time, traceparent, data) AS rn FROM pe WHERE event_id IS NOT NULL) WHERE rn = 1
    UNION ALL SELECT * FROM pe WHERE event_id IS NULL
), p AS (
    SELECT make_timestamptz((epoch_us(event_time) // 900000000) * 900000000) AS window_start, count(*) AS payments,
           count(*) FILTER (WHERE json_type(try(CAST(data AS JSON)), '$.status') = 'VARCHAR' AND json_extract_string(try(CAST(data AS JSON)), '$.status') = 'failed') AS failed
    FROM pd GROUP BY 1
), j AS (
    SELECT coalesce(t.window_start, p.window_start) AS window_start, t.gmv, prev.gmv AS prev_gmv, t.searches, t.zero, t.checkouts, t.errors, p.payments, p.failed
    FROM t FULL JOIN p ON t.window_start = p.window_start
    LEFT JOIN t prev ON prev.window_start = coalesce(t.window_start, p.window_start) - INTERVAL 15 MINUTE
)
SELECT window_start, 'gmv_drop' AS alert, coalesce(gmv, 0) / prev_gmv AS value, 0.7 AS threshold FROM j WHERE prev_gmv > 0 AND coalesce(gmv, 0) / prev_gmv < 0.7
UNION ALL SELECT window_start, 'zero_result_searches', zero / CAST(searches AS DOUBLE), 0.2 FROM j WHERE searches > 0 AND zero / CAST(searches AS DOUBLE) > 0.2
UNION ALL SELECT window_start, 'checkout_errors', errors / CAST(checkouts AS DOUBLE), 0.01 FROM j WHERE checkouts > 0 AND errors / CAST(checkouts AS DOUBLE) > 0.01
UNION ALL SELECT window_start, 'payment_failures', failed / CAST(payments AS DOUBLE), 0.05 FROM j WHERE payments > 0 AND failed / CAST(payments AS DOUBLE) > 0.05
