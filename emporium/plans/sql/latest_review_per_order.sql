-- uses: silver_reviews
-- Newest live review per order: greatest answer time (NULL last), then greatest review_id.
SELECT order_id, review_id, review_score, review_creation_date, review_answer_timestamp
FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id
                                 ORDER BY review_answer_timestamp DESC NULLS LAST, review_id DESC NULLS LAST) AS rn
    FROM silver_reviews WHERE is_deleted IS DISTINCT FROM 1
) WHERE rn = 1
