-- Members, points and tiers of the loyalty programme per month.
WITH e AS (
  SELECT loyalty_earnings.* FROM service_records WHERE loyalty_earnings IS NOT NULL
), a AS (
  SELECT loyalty_redemptions.* FROM service_records WHERE loyalty_redemptions IS NOT NULL
), r AS (
  SELECT * FROM a WHERE NOT checkout_failed AND points >= 100
), t AS (
  SELECT date_trunc('month', earned_at) AS m FROM e UNION SELECT date_trunc('month', redeemed_at) FROM a
), months AS (
  SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS m FROM t
), since AS (
  SELECT customer_id, min(earned_at) AS since FROM e GROUP BY 1
), standing AS (
  SELECT m, s.customer_id,
    coalesce((SELECT sum(total_amount) FROM shop_orders o
              WHERE o.customer_id = s.customer_id AND status = 'completed' AND currency = 'VND'
                AND o.created_at >= m - INTERVAL 11 MONTH AND o.created_at < m + INTERVAL 1 MONTH), 0) AS spend,
    EXISTS (SELECT 1 FROM e WHERE e.customer_id = s.customer_id AND date_trunc('month', earned_at) = m)
      OR EXISTS (SELECT 1 FROM r WHERE r.customer_id = s.customer_id AND date_trunc('month', redeemed_at) = m) AS active
  FROM months JOIN since s ON since < m + INTERVAL 1 MONTH
), members AS (
  SELECT m, count(*) AS members, count(*) FILTER (active) AS active_members,
    count(*) FILTER (spend < 5000000) AS bronze,
    count(*) FILTER (spend >= 5000000 AND spend < 15000000) AS silver,
    count(*) FILTER (spend >= 15000000 AND spend < 50000000) AS gold,
    count(*) FILTER (spend >= 50000000) AS platinum
  FROM standing GROUP BY m
), earned AS (
  SELECT date_trunc('month', earned_at) AS m, sum(points) AS points_earned,
    sum(points) FILTER (source = 'order') AS order_points, sum(points) FILTER (source = 'welcome') AS welcome_points,
    sum(points) FILTER (source = 'referral') AS referral_points
  FROM e GROUP BY 1
), redeemed AS (
  SELECT date_trunc('month', redeemed_at) AS m, sum(points) AS points_redeemed, count(*) AS redemptions FROM r GROUP BY 1
)
SELECT m::DATE AS month, coalesce(members, 0) AS members, coalesce(active_members, 0) AS active_members,
  coalesce(points_earned, 0) AS points_earned, coalesce(order_points, 0) AS order_points,
  coalesce(welcome_points, 0) AS welcome_points, coalesce(referral_points, 0) AS referral_points,
  coalesce(points_redeemed, 0) AS points_redeemed, coalesce(redemptions, 0) AS redemptions,
  coalesce(points_redeemed, 0) / nullif(points_earned, 0) AS redemption_rate,
  coalesce(points_earned, 0) / nullif(members, 0) AS points_per_member,
  coalesce(bronze, 0) AS bronze, coalesce(silver, 0) AS silver, coalesce(gold, 0) AS gold, coalesce(platinum, 0) AS platinum
FROM months LEFT JOIN members USING (m) LEFT JOIN earned USING (m) LEFT JOIN redeemed USING (m)
