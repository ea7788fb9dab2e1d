WITH t AS (
    SELECT 'tracking' AS feed, event_id, received_at, (epoch_us(received_at) - epoch_us(occurred_at)) / 1e6 AS lag,
           CASE WHEN event_id IS NOT NULL THEN row_number() OVER (PARTITION BY event_id ORDER BY received_at, event_type, user_id, session_id, product_id, category_id, order_id, revenue, quantity, page_url, referrer, user_agent, ip_address, device_type, metadata, occurred_at) END AS rn
    FROM tracking_events
), d AS (
    SELECT 'domain' AS feed, event_id, received_at, (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS lag,
           CASE WHEN event_id IS NOT NULL THEN row_number() OVER (PARTITION BY event_id ORDER BY received_at, event_type, event_version, source, aggregate_id, sequence_number, event_time, traceparent, data) END AS rn
    FROM domain_events
), r AS (
    SELECT feed, date_trunc('hour', received_at) AS hour, event_id IS NULL OR trim(event_id) = '' AS missing, rn > 1 AS rep, lag FROM (SELECT * FROM t UNION ALL SELECT * FROM d)
), a AS (
    SELECT feed, hour, count(*) AS rows, count(*) FILTER (WHERE missing) AS missing_id, count(*) FILTER (WHERE coalesce(rep, false)) AS repeats,
           max(lag) AS lag_max_seconds FROM r GROUP BY ALL
), p AS (
    SELECT feed, hour, lag AS lag_p95_seconds FROM (
        SELECT feed, hour, lag, row_number() OVER (PARTITION BY feed, hour ORDER BY lag) AS k, count(*) OVER (PARTITION BY feed, hour) AS n
        FROM r WHERE lag IS NOT NULL
    ) WHERE k = greatest(ceil(n * 0.95), 1)
)
SELECT a.feed, a.hour, CAST(rows AS BIGINT) AS rows, CAST(missing_id AS BIGINT) AS missing_id, CAST(repeats AS BIGINT) AS repeats,
       p.lag_p95_seconds, a.lag_max_seconds
FROM a LEFT JOIN p USING (feed, hour)
