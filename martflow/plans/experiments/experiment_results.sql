WITH ex AS (
    SELECT user_id, min(occurred_at) AS exposed_at FROM tracking_events
    WHERE user_id IS NOT NULL AND json_type(try(CAST(metadata AS JSON)), '$.exp') = 'VARCHAR'
      AND json_extract_string(try(CAST(metadata AS JSON)), '$.exp') = 'hp_banner'
    GROUP BY user_id
), e AS (
    SELECT *, CASE WHEN CAST(('0x' || substr(md5('hp_banner:' || CAST(user_id AS VARCHAR)), 1, 8))::UBIGINT % 10000 AS INTEGER) < 5000 THEN 'control' ELSE 'treatment' END AS variant FROM ex
), conv AS (
    SELECT e.user_id, e.variant, o.currency, o.total_amount FROM e JOIN shop_orders o ON o.customer_id = e.user_id
    WHERE o.status NOT IN ('cancelled', 'failed') AND o.created_at >= e.exposed_at
), arms AS (
    SELECT e.variant, count(*) AS users, count(*) FILTER (WHERE e.user_id IN (SELECT user_id FROM conv)) AS converters FROM e GROUP BY e.variant
), aov AS (
    SELECT variant, avg(CAST(total_amount AS DOUBLE)) AS aov_vnd FROM conv WHERE currency = 'VND' GROUP BY variant
), rt AS (
    SELECT epoch_us(max(exposed_at)) - epoch_us(min(exposed_at)) AS r FROM ex
), j AS (
    SELECT a.*, a.converters / CAST(a.users AS DOUBLE) AS conversion, aov.aov_vnd, c.users AS cu, c.converters AS cc,
           c.converters / CAST(c.users AS DOUBLE) AS cr, rt.r
    FROM arms a LEFT JOIN aov USING (variant), (SELECT * FROM arms WHERE variant = 'control') c, rt
), z AS (
    SELECT *, (converters + cc) / CAST(users + cu AS DOUBLE) AS pooled FROM j
), zz AS (
    SELECT *, sqrt(pooled * (1 - pooled) * (1.0 / users + 1.0 / cu)) AS se FROM z
), zzz AS (
    SELECT *, CASE WHEN variant <> 'control' AND se > 0 THEN (conversion - cr) / se END AS zv FROM zz
)
SELECT variant, CAST(users AS BIGINT) AS users, CAST(converters AS BIGINT) AS converters, conversion, aov_vnd, zv AS z,
       CASE WHEN zv IS NOT NULL THEN abs(zv) >= 1.96 END AS significant,
       CASE WHEN variant = 'control' THEN NULL
            WHEN abs(zv) >= 1.96 AND conversion > cr AND r >= 14 * 86400000000 AND users >= 10000 AND cu >= 10000 THEN 'winner'
            WHEN r > 28 * 86400000000 THEN 'inconclusive' ELSE 'running' END AS decision
FROM zzz
