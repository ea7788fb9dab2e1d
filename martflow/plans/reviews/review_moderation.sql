WITH r AS (
    SELECT *, lower(concat_ws(' ', coalesce(title, ''), coalesce(content, ''))) AS txt,
           row_number() OVER (PARTITION BY customer_id ORDER BY created_at, review_id) AS rn
    FROM product_reviews
), s AS (
    SELECT r.*,
           coalesce(regexp_matches(txt, '(^|[^\p{L}\p{N}_])(frakking|blarg|dregwit|smeg)($|[^\p{L}\p{N}_])'), false) AS profanity,
           coalesce(regexp_matches(txt, 'https?://|www\.') OR regexp_matches(regexp_replace(txt, '[\s-]', '', 'g'), '[0-9]{9,}'), false) AS spam,
           len(list_filter(regexp_split_to_array(coalesce(content, ''), '\s+'), lambda x: x <> '')) < 3 AS low_quality,
           rn = 1 AS first_review,
           (SELECT count(*) FROM product_reviews q WHERE q.customer_id = r.customer_id
              AND q.created_at >= r.created_at - INTERVAL 24 HOUR AND q.created_at < r.created_at) > 3 AS many_recent,
           rating = 5 AND coalesce(regexp_matches(txt, '(^|[^\p{L}\p{N}_])(broke|wrong|late|noisy|terrible)($|[^\p{L}\p{N}_])'), false) AS five_star_negative,
           false AS risky_ip
    FROM r
), t AS (
    SELECT review_id, list_filter([CASE WHEN profanity THEN 'profanity' END, CASE WHEN spam THEN 'spam' END,
                                   CASE WHEN low_quality THEN 'low_quality' END, CASE WHEN first_review THEN 'first_review' END,
                                   CASE WHEN many_recent THEN 'many_recent' END, CASE WHEN five_star_negative THEN 'five_star_negative' END,
                                   CASE WHEN risky_ip THEN 'risky_ip' END], lambda x: x IS NOT NULL) AS signals,
           CAST(least(30 * profanity::INT + 50 * spam::INT + 20 * low_quality::INT + 10 * first_review::INT + 15 * many_recent::INT
                      + 25 * five_star_negative::INT + 20 * risky_ip::INT, 100) AS INTEGER) AS score
    FROM s
)
SELECT review_id, score, signals, CASE WHEN score < 30 THEN 'approve' WHEN score <= 70 THEN 'manual' ELSE 'reject' END AS decision FROM t
