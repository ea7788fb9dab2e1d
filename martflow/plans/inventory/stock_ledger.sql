WITH dev AS (
    SELECT *, try(CAST(data AS JSON)) AS j FROM (
        SELECT * FROM domain_events WHERE event_id IS NULL AND event_type IN ('stock.updated')
        UNION ALL
        SELECT * EXCLUDE (rn) FROM (
            SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, event_type, event_version, source, aggregate_id, sequence_number, event_time, traceparent, data) AS rn
            FROM domain_events WHERE event_id IS NOT NULL AND event_type IN ('stock.updated')
        ) WHERE rn = 1
    )
), r AS (
    SELECT (CASE WHEN json_type(j, '$.sku') = 'VARCHAR' THEN json_extract_string(j, '$.sku') END) AS sku, (CASE WHEN json_type(j, '$.warehouse_id') = 'VARCHAR' THEN json_extract_string(j, '$.warehouse_id') END) AS warehouse_id, (CASE WHEN json_type(j, '$.quantity') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(j, '$.quantity') AS BIGINT) END) AS quantity,
           (CASE WHEN json_type(j, '$.previous_quantity') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(j, '$.previous_quantity') AS BIGINT) END) AS recorded_previous, sequence_number, event_time, event_id
    FROM dev
), k AS (
    SELECT *, row_number() OVER w AS position, lag(quantity) OVER w AS expected_previous
    FROM r WHERE sku IS NOT NULL AND warehouse_id IS NOT NULL AND quantity IS NOT NULL
    WINDOW w AS (PARTITION BY sku, warehouse_id ORDER BY sequence_number NULLS LAST, event_time, event_id NULLS LAST)
)
SELECT sku, warehouse_id, CAST(position AS INTEGER) AS position, event_id, CAST(quantity AS INTEGER) AS quantity,
       CAST(recorded_previous AS INTEGER) AS recorded_previous, CAST(expected_previous AS INTEGER) AS expected_previous,
       CAST(quantity - recorded_previous AS INTEGER) AS delta,
       expected_previous IS NOT NULL AND expected_previous IS DISTINCT FROM recorded_previous AS mismatch
FROM k
