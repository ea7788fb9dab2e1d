WITH dev AS (
    SELECT *, try(CAST(data AS JSON)) AS j FROM (
        SELECT * FROM domain_events WHERE event_id IS NULL AND event_type IN ('product.created', 'product.updated', 'product.deleted')
        UNION ALL
        SELECT * EXCLUDE (rn) FROM (
            SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, event_type, event_version, source, aggregate_id, sequence_number, event_time, traceparent, data) AS rn
            FROM domain_events WHERE event_id IS NOT NULL AND event_type IN ('product.created', 'product.updated', 'product.deleted')
        ) WHERE rn = 1
    )
), ch AS (
    SELECT CAST(json_extract_string(j, '$.product_id') AS BIGINT) AS product_id, event_type, sequence_number, event_time, event_id, j
    FROM dev
    WHERE json_type(j) = 'OBJECT' AND regexp_full_match(coalesce(json_extract_string(j, '$.product_id'), ''), '[0-9]+')
), fresh AS (
    SELECT ch.* FROM ch LEFT JOIN catalog_products p USING (product_id)
    WHERE NOT coalesce(ch.event_time <= p.updated_at, false)
), win AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY sequence_number DESC NULLS LAST, event_time DESC NULLS LAST, event_id DESC NULLS LAST) AS rn
        FROM fresh
    ) WHERE rn = 1
)
SELECT coalesce(p.product_id, w.product_id) AS product_id,
       CASE WHEN p.product_id IS NOT NULL THEN p.sku ELSE json_extract_string(w.j, '$.sku') END AS sku,
       CASE WHEN json_exists(w.j, '$.name') THEN json_extract_string(w.j, '$.name') ELSE p.name END AS name,
       CASE WHEN json_exists(w.j, '$.status') THEN json_extract_string(w.j, '$.status') ELSE p.status END AS status,
       CASE WHEN json_exists(w.j, '$.brand') THEN json_extract_string(w.j, '$.brand') ELSE p.brand END AS brand,
       CASE WHEN json_exists(w.j, '$.category_id') THEN try_cast(json_extract_string(w.j, '$.category_id') AS BIGINT) ELSE p.category_id END AS category_id,
       CASE WHEN w.product_id IS NOT NULL THEN w.event_time ELSE p.updated_at END AS updated_at
FROM catalog_products p FULL OUTER JOIN win w ON p.product_id = w.product_id
WHERE w.event_type IS DISTINCT FROM 'product.deleted'
