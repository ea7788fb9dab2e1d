WITH c AS (
    SELECT customer_id,
           coalesce(trim(first_name), '') <> '' AND coalesce(trim(last_name), '') <> '' AS name_ok,
           coalesce(len(string_split(trim(email), '@')) = 2
                    AND length(string_split(trim(email), '@')[1]) > 0
                    AND contains(string_split(trim(email), '@')[2], '.'), false) AS email_ok,
           coalesce(trim(phone), '') <> '' AS phone_ok,
           birth_date IS NOT NULL AS birth_ok,
           marketing_consent IS NOT NULL AS pref_ok
    FROM shoppers WHERE deleted_at IS NULL
)
SELECT customer_id,
       (name_ok::INT + email_ok::INT + phone_ok::INT + birth_ok::INT + pref_ok::INT) / 5.0 AS completeness,
       list_filter(['name', 'email', 'phone', 'birth_date', 'preferences'],
                   lambda x, i: NOT [name_ok, email_ok, phone_ok, birth_ok, pref_ok][i]) AS missing
FROM c
