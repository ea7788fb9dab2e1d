WITH dev AS (
    SELECT *, try(CAST(data AS JSON)) AS j FROM (
        SELECT * FROM domain_events WHERE event_id IS NULL AND event_type IN ('price.updated')
        UNION ALL
        SELECT * EXCLUDE (rn) FROM (
            SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, event_type, event_version, source, aggregate_id, sequence_number, event_time, traceparent, data) AS rn
            FROM domain_events WHERE event_id IS NOT NULL AND event_type IN ('price.updated')
        ) WHERE rn = 1
    )
), r AS (
    SELECT event_id, json_extract_string(j, '$.product_id') AS product_id, json_extract_string(j, '$.warehouse_id') AS warehouse_id, json_extract_string(j, '$.price_type') AS price_type,
           event_time AS valid_from, sequence_number, CAST(round((CASE WHEN json_type(j, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(j, '$.price') AS DECIMAL(38,10)) END), 2) AS DECIMAL(18,2)) AS price
    FROM dev WHERE json_type(j) = 'OBJECT'
), k AS (
    SELECT *, lead(valid_from) OVER w AS valid_to, lag(price) OVER w AS previous_price FROM r
    WHERE product_id IS NOT NULL AND price IS NOT NULL
    WINDOW w AS (PARTITION BY product_id, warehouse_id, price_type ORDER BY valid_from, sequence_number NULLS LAST, event_id NULLS LAST)
)
SELECT event_id, product_id, warehouse_id, price_type, valid_from, valid_to, price, previous_price,
       CAST(price - previous_price AS DOUBLE) / nullif(CAST(previous_price AS DOUBLE), 0) * 100 AS change_pct
FROM k
