-- Current reviews: newest version per (review_id, order_id), strings trimmed only.
WITH cleaned AS (
    SELECT review_pk, trim(review_id, ' ') AS review_id, trim(order_id, ' ') AS order_id, review_score,
           trim(review_comment_title, ' ') AS review_comment_title,
           trim(review_comment_message, ' ') AS review_comment_message,
           review_creation_date, review_answer_timestamp, created_at, updated_at, is_deleted, extracted_at
    FROM order_reviews
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY review_id, order_id
                                 ORDER BY updated_at DESC NULLS LAST, extracted_at DESC,
                                 review_pk ASC NULLS FIRST, review_score ASC NULLS FIRST, review_comment_title ASC NULLS FIRST, review_comment_message ASC NULLS FIRST, review_creation_date ASC NULLS FIRST, review_answer_timestamp ASC NULLS FIRST, created_at ASC NULLS FIRST, updated_at ASC NULLS FIRST, is_deleted ASC NULLS FIRST, extracted_at ASC NULLS FIRST) AS rn
    FROM cleaned
)
SELECT review_pk, review_id, order_id, review_score, review_comment_title, review_comment_message,
       review_creation_date, review_answer_timestamp, created_at, updated_at, is_deleted
FROM ranked WHERE rn = 1
