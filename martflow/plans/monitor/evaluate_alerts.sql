WITH p AS (
  SELECT time_bucket(INTERVAL 60 MINUTE, created_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS w,
         avg((status = 'failed')::INT) AS v
  FROM payments GROUP BY 1
), c AS (
  SELECT time_bucket(INTERVAL 1440 MINUTE, created_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS w,
         avg((status = 'cancelled')::INT) AS v
  FROM shop_orders GROUP BY 1
), o AS (
  SELECT time_bucket(INTERVAL 60 MINUTE, created_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS w FROM shop_orders
), e AS (
  SELECT unnest(generate_series(min(w), max(w), INTERVAL 60 MINUTE)) AS w FROM o
)
SELECT 1::BIGINT AS rule_id, w AS window_start, 'payment_failure_rate' AS metric, v AS value, 0.05::DOUBLE AS threshold, 'critical' AS severity FROM p WHERE v > 0.05
UNION ALL SELECT 2, w, 'cancellation_rate', v, 0.1, 'warning' FROM c WHERE v > 0.1
UNION ALL SELECT 3, w, 'orders', 0, 1, 'critical' FROM e WHERE w NOT IN (SELECT w FROM o)
