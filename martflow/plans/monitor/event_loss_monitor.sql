WITH ev AS (
    SELECT * REPLACE (lower(trim(event_type)) AS event_type) FROM (
        SELECT * FROM tracking_events WHERE event_id IS NULL
        UNION ALL
        SELECT * EXCLUDE (rn) FROM (
            SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, event_type, user_id, session_id, product_id, category_id, order_id, revenue, quantity, page_url, referrer, user_agent, ip_address, device_type, metadata, occurred_at) AS rn
            FROM tracking_events WHERE event_id IS NOT NULL
        ) WHERE rn = 1
    )
), d AS (
    SELECT event_type, CAST(occurred_at AT TIME ZONE 'UTC' AS DATE) AS day FROM ev
), c AS (
    SELECT event_type, day, count(*) AS n FROM d GROUP BY ALL
), g AS (
    SELECT t.event_type, CAST(unnest(generate_series((SELECT min(day) FROM d), (SELECT max(day) FROM d), INTERVAL 1 DAY)) AS DATE) AS day
    FROM (SELECT DISTINCT event_type FROM c) t
), f AS (
    SELECT g.event_type, g.day, coalesce(c.n, 0) AS count FROM g LEFT JOIN c USING (event_type, day)
), w AS (
    SELECT *, avg(count) OVER x AS baseline, count(*) OVER x AS n_prior FROM f
    WINDOW x AS (PARTITION BY event_type ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT event_type, day, CAST(count AS BIGINT) AS count, CAST(baseline AS DOUBLE) AS baseline FROM w
WHERE n_prior = 7 AND baseline > 0 AND count < 0.8 * baseline
