WITH r AS (SELECT unnest([1000000000001, 1000000000002, 1000000000003, 1000000000002, 42]) AS customer_id)
SELECT customer_id,
       CASE WHEN hit THEN 'anonymized_' || CAST(customer_id AS VARCHAR) || '@deleted.com' ELSE email END AS email,
       CASE WHEN hit THEN 'Deleted' ELSE first_name END AS first_name,
       CASE WHEN hit THEN 'User' ELSE last_name END AS last_name,
       CASE WHEN hit THEN NULL ELSE phone END AS phone,
       status, customer_group, registration_source, country_code,
       CASE WHEN hit THEN NULL ELSE birth_date END AS birth_date,
       marketing_consent, created_at, updated_at, deleted_at
FROM (SELECT *, customer_id IN (SELECT customer_id FROM r) AS hit FROM shoppers)
