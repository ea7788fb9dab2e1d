WITH cohorts AS (
    SELECT customer_id, CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) AS cohort_month FROM shoppers
), last AS (
    SELECT CAST(max(date_trunc('month', created_at AT TIME ZONE 'UTC')) AS DATE) AS last_month FROM shop_orders
), buys AS (
    SELECT o.customer_id, c.cohort_month,
           date_diff('month', c.cohort_month, CAST(date_trunc('month', o.created_at AT TIME ZONE 'UTC') AS DATE)) AS idx,
           CASE WHEN o.currency = 'VND' THEN o.total_amount END AS vnd
    FROM shop_orders o JOIN cohorts c USING (customer_id)
    WHERE o.status NOT IN ('cancelled', 'failed')
), per AS (
    SELECT cohort_month, sum(vnd) AS revenue_vnd,
           count(DISTINCT customer_id) FILTER (WHERE idx = 1) AS n1,
           count(DISTINCT customer_id) FILTER (WHERE idx = 3) AS n3,
           count(DISTINCT customer_id) FILTER (WHERE idx = 6) AS n6
    FROM buys GROUP BY cohort_month
), sizes AS (
    SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month
)
SELECT s.cohort_month, CAST(s.cohort_size AS BIGINT) AS cohort_size,
       CASE WHEN s.cohort_month + INTERVAL 1 MONTH <= l.last_month THEN coalesce(p.n1, 0) / CAST(s.cohort_size AS DOUBLE) END AS m1,
       CASE WHEN s.cohort_month + INTERVAL 3 MONTH <= l.last_month THEN coalesce(p.n3, 0) / CAST(s.cohort_size AS DOUBLE) END AS m3,
       CASE WHEN s.cohort_month + INTERVAL 6 MONTH <= l.last_month THEN coalesce(p.n6, 0) / CAST(s.cohort_size AS DOUBLE) END AS m6,
       CAST(coalesce(p.revenue_vnd, 0) AS DECIMAL(18,2)) AS revenue_vnd
FROM sizes s LEFT JOIN per p USING (cohort_month), last l
