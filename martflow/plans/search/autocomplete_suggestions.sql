WITH ev AS (
    SELECT * REPLACE (lower(trim(event_type)) AS event_type) FROM (
        SELECT * FROM tracking_events WHERE event_id IS NULL
        UNION ALL
        SELECT * EXCLUDE (rn) FROM (
            SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, event_type, user_id, session_id, product_id, category_id, order_id, revenue, quantity, page_url, referrer, user_agent, ip_address, device_type, metadata, occurred_at) AS rn
            FROM tracking_events WHERE event_id IS NOT NULL
        ) WHERE rn = 1
    )
), views AS (
    SELECT product_id, count(*) AS views FROM ev WHERE event_type = 'product_view' AND product_id IS NOT NULL GROUP BY product_id
), live AS (
    SELECT p.*, coalesce(v.views, 0) AS views FROM catalog_products p LEFT JOIN views v USING (product_id)
    WHERE p.deleted_at IS NULL AND lower(trim(p.status)) = 'active'
), c AS (
    SELECT 'product' AS kind, lower(trim(name)) AS text, product_id, views FROM live
    UNION ALL SELECT 'brand', lower(trim(brand)), product_id, views FROM live
    UNION ALL SELECT 'category', unnest(list_distinct(list_filter([lower(trim(category_path[2])), lower(trim(category_path[3]))], lambda x: x IS NOT NULL))), product_id, views FROM live
), cands AS (
    SELECT kind, text, sum(views) AS score FROM c WHERE text IS NOT NULL AND length(text) >= 2 GROUP BY ALL
), px AS (
    SELECT kind, text, score, substring(text, 1, n) AS prefix FROM cands, range(2, least(length(text), 10) + 1) t(n)
), r AS (
    SELECT *, row_number() OVER (PARTITION BY prefix ORDER BY score DESC, kind, text) AS rank FROM px
)
SELECT prefix, CAST(rank AS INTEGER) AS rank, kind, text AS suggestion, CAST(score AS BIGINT) AS score FROM r WHERE rank <= 10
