SELECT customer_id, 'hp_banner' AS experiment, CAST(('0x' || substr(md5('hp_banner:' || CAST(customer_id AS VARCHAR)), 1, 8))::UBIGINT % 10000 AS INTEGER) AS bucket,
       CASE WHEN CAST(('0x' || substr(md5('hp_banner:' || CAST(customer_id AS VARCHAR)), 1, 8))::UBIGINT % 10000 AS INTEGER) < 5000 THEN 'control' ELSE 'treatment' END AS variant
FROM shoppers
