SELECT product_id, avg(rating) AS avg_rating, CAST(count(*) AS BIGINT) AS reviews,
       CAST(count(*) FILTER (WHERE floor(rating) = 1) AS BIGINT) AS stars1,
       CAST(count(*) FILTER (WHERE floor(rating) = 2) AS BIGINT) AS stars2,
       CAST(count(*) FILTER (WHERE floor(rating) = 3) AS BIGINT) AS stars3,
       CAST(count(*) FILTER (WHERE floor(rating) = 4) AS BIGINT) AS stars4,
       CAST(count(*) FILTER (WHERE floor(rating) = 5) AS BIGINT) AS stars5,
       CAST(count(*) FILTER (WHERE is_verified) AS BIGINT) AS verified,
       CAST(sum(helpful_count) AS BIGINT) AS helpful_votes
FROM product_reviews WHERE status = 'approved' GROUP BY product_id
