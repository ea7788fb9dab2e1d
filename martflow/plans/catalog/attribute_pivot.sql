SELECT product_id, attributes['material'] AS material, attributes['origin'] AS origin,
       attributes['screen_size'] AS screen_size, attributes['voltage'] AS voltage,
       (CASE WHEN regexp_full_match(trim(attributes['warranty_months']), '[+-]?[0-9]+') THEN TRY_CAST(trim(attributes['warranty_months']) AS INTEGER) END) AS warranty_months, (CASE WHEN regexp_full_match(trim(attributes['pages']), '[+-]?[0-9]+') THEN TRY_CAST(trim(attributes['pages']) AS INTEGER) END) AS pages
FROM catalog_products WHERE deleted_at IS NULL
