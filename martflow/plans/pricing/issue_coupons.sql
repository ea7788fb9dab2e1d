WITH a AS (
    SELECT customer_id, upper(sha256('change-me:summer-sale:' || CAST(customer_id AS VARCHAR))) AS h
    FROM shoppers WHERE status = 'active' AND deleted_at IS NULL AND coalesce(marketing_consent, false)
), s AS (
    SELECT *, substr(h, 1, 10) AS short, count(*) OVER (PARTITION BY substr(h, 1, 10)) AS n FROM a
)
SELECT customer_id, 'summer-sale' AS promotion, CASE WHEN n > 1 THEN substr(h, 1, 16) ELSE short END AS code FROM s
