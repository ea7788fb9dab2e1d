WITH ev AS (
    SELECT * REPLACE (lower(trim(event_type)) AS event_type) FROM (
        SELECT * FROM tracking_events WHERE event_id IS NULL
        UNION ALL
        SELECT * EXCLUDE (rn) FROM (
            SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, event_type, user_id, session_id, product_id, category_id, order_id, revenue, quantity, page_url, referrer, user_agent, ip_address, device_type, metadata, occurred_at) AS rn
            FROM tracking_events WHERE event_id IS NOT NULL
        ) WHERE rn = 1
    )
), s AS (
    SELECT user_id, session_id, occurred_at,
           regexp_replace(lower(trim(CASE WHEN json_type(try(CAST(metadata AS JSON)), '$.query') = 'VARCHAR' THEN json_extract_string(try(CAST(metadata AS JSON)), '$.query') END)), '\s+', ' ', 'g') AS query,
           TRY_CAST(json_extract(try(CAST(metadata AS JSON)), '$.results') AS DOUBLE) AS results,
           TRY_CAST(json_extract(try(CAST(metadata AS JSON)), '$.latency_ms') AS DOUBLE) AS latency_ms
    FROM ev WHERE event_type = 'search'
), ss AS (SELECT * FROM s WHERE query IS NOT NULL AND query <> ''), pv AS (
    SELECT session_id, occurred_at FROM ev WHERE event_type = 'product_view' AND session_id IS NOT NULL
), pu AS (
    SELECT session_id, occurred_at FROM ev WHERE event_type = 'purchase' AND session_id IS NOT NULL
), f AS (
    SELECT ss.*,
           ss.session_id IS NOT NULL AND EXISTS (SELECT 1 FROM pv WHERE pv.session_id = ss.session_id AND pv.occurred_at >= ss.occurred_at AND pv.occurred_at <= ss.occurred_at + INTERVAL 5 MINUTE) AS clicked,
           ss.session_id IS NOT NULL AND EXISTS (SELECT 1 FROM pu WHERE pu.session_id = ss.session_id AND pu.occurred_at >= ss.occurred_at AND pu.occurred_at <= ss.occurred_at + INTERVAL 60 MINUTE) AS converted
    FROM ss
)
SELECT query, CAST(count(*) AS BIGINT) AS searches, CAST(count(DISTINCT user_id) AS BIGINT) AS users, avg(results) AS avg_results,
       CAST(count(*) FILTER (WHERE results = 0) AS BIGINT) AS zero_results,
       CAST(count(*) FILTER (WHERE clicked) AS BIGINT) AS clicked, count(*) FILTER (WHERE clicked) / CAST(count(*) AS DOUBLE) AS ctr,
       CAST(count(*) FILTER (WHERE converted) AS BIGINT) AS converted, avg(latency_ms) AS avg_latency_ms
FROM f GROUP BY query
