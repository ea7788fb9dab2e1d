WITH c AS (
    SELECT p.payment_id, p.amount, p.country_code,
           (SELECT count(*) FROM payments q WHERE q.customer_id = p.customer_id
              AND q.created_at > p.created_at - INTERVAL 24 HOUR AND q.created_at <= p.created_at) AS n24
    FROM payments p
), f AS (
    SELECT payment_id, list_filter([CASE WHEN amount > 10000 THEN 'high_amount' END,
                                    CASE WHEN upper(trim(country_code)) IN ('NG', 'RU') THEN 'risky_country' END,
                                    CASE WHEN n24 > 10 THEN 'velocity' END], lambda x: x IS NOT NULL) AS factors
    FROM c
)
SELECT payment_id, CAST(len(factors) * 40 AS INTEGER) AS score, factors,
       CASE WHEN len(factors) * 40 > 75 THEN 'block' ELSE 'allow' END AS decision
FROM f
