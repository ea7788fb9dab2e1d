WITH ev AS (
    SELECT * REPLACE (lower(trim(event_type)) AS event_type) FROM (
        SELECT * FROM tracking_events WHERE event_id IS NULL
        UNION ALL
        SELECT * EXCLUDE (rn) FROM (
            SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, event_type, user_id, session_id, product_id, category_id, order_id, revenue, quantity, page_url, referrer, user_agent, ip_address, device_type, metadata, occurred_at) AS rn
            FROM tracking_events WHERE event_id IS NOT NULL
        ) WHERE rn = 1
    )
), b AS (
    SELECT make_timestamptz((epoch_us(occurred_at) // 900000000) * 900000000) AS bucket_start, event_type, revenue FROM ev
), per AS (
    SELECT bucket_start,
           CAST(count(*) FILTER (WHERE event_type IN ('page_view', 'product_view')) AS DOUBLE) AS page_views,
           CAST(count(*) FILTER (WHERE event_type = 'purchase') AS DOUBLE) AS purchases,
           CAST(coalesce(sum(revenue) FILTER (WHERE event_type = 'purchase'), 0) AS DOUBLE) AS gmv
    FROM b GROUP BY bucket_start
), m AS (
    SELECT 'page_views' AS metric, bucket_start, page_views AS value FROM per
    UNION ALL SELECT 'purchases', bucket_start, purchases FROM per
    UNION ALL SELECT 'gmv', bucket_start, gmv FROM per
), g AS (
    SELECT t.metric, unnest(generate_series((SELECT min(bucket_start) FROM per), (SELECT max(bucket_start) FROM per), INTERVAL 15 MINUTE)) AS bucket_start
    FROM (SELECT DISTINCT metric FROM m) t
), f AS (
    SELECT g.metric, g.bucket_start, coalesce(m.value, 0.0) AS value FROM g LEFT JOIN m USING (metric, bucket_start)
), s AS (
    SELECT *, avg(value) OVER x AS mean, stddev_samp(value) OVER x AS stddev, count(*) OVER x AS n FROM f
    WINDOW x AS (PARTITION BY metric ORDER BY bucket_start ROWS BETWEEN 96 PRECEDING AND 1 PRECEDING)
), z AS (
    SELECT *, (value - mean) / stddev AS z FROM s WHERE n = 96 AND stddev > 0
)
SELECT metric, bucket_start, value, mean, stddev, z FROM z WHERE abs(z) > 3
