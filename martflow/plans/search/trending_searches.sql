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
), ss AS (SELECT * FROM s WHERE query IS NOT NULL AND query <> ''), c AS (
    SELECT query,
           count(*) FILTER (WHERE occurred_at >= TIMESTAMPTZ '2025-06-24 00:00:00+00') AS current,
           count(*) FILTER (WHERE occurred_at < TIMESTAMPTZ '2025-06-24 00:00:00+00') AS previous
    FROM ss WHERE occurred_at >= TIMESTAMPTZ '2025-06-17 00:00:00+00' AND occurred_at < TIMESTAMPTZ '2025-07-01 00:00:00+00' GROUP BY query
), g AS (
    SELECT *, current / nullif(CAST(previous AS DOUBLE), 0) - 1 AS growth FROM c
), pop AS (
    SELECT 'popular' AS list, row_number() OVER (ORDER BY current DESC, query) AS rank, query, current, previous, growth FROM g WHERE current >= 1
), tr AS (
    SELECT 'trending' AS list, row_number() OVER (ORDER BY growth DESC NULLS LAST, current DESC, query) AS rank, query, current, previous, growth FROM g WHERE previous >= 5
)
SELECT list, CAST(rank AS INTEGER) AS rank, query, CAST(current AS BIGINT) AS current, CAST(previous AS BIGINT) AS previous, growth
FROM (SELECT * FROM pop UNION ALL SELECT * FROM tr) WHERE rank <= 20
