WITH p AS (
    SELECT product_id, category_path[2] AS category, trim(attributes['warranty_months']) AS w, trim(attributes['pages']) AS pg,
           trim(attributes['screen_size']) AS sc
    FROM catalog_products WHERE deleted_at IS NULL
)
SELECT product_id, 'warranty_months' AS attribute, 'missing_required' AS issue, CAST(NULL AS VARCHAR) AS value FROM p
WHERE category IN ('Electronics', 'Tools') AND coalesce(w, '') = ''
UNION ALL
SELECT product_id, 'warranty_months', 'wrong_type', w FROM p
WHERE coalesce(w, '') <> '' AND NOT coalesce((CASE WHEN regexp_full_match(trim(w), '[+-]?[0-9]+') THEN TRY_CAST(trim(w) AS INTEGER) END) BETWEEN 0 AND 120, false)
UNION ALL
SELECT product_id, 'pages', 'wrong_type', pg FROM p WHERE coalesce(pg, '') <> '' AND NOT coalesce((CASE WHEN regexp_full_match(trim(pg), '[+-]?[0-9]+') THEN TRY_CAST(trim(pg) AS INTEGER) END) > 0, false)
UNION ALL
SELECT product_id, 'screen_size', 'wrong_type', sc FROM p WHERE coalesce(sc, '') <> '' AND NOT regexp_full_match(sc, '[0-9]+(\.[0-9]+)? in')
