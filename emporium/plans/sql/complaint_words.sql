-- uses: silver_reviews, silver_order_items, silver_products
WITH sold AS (
    SELECT DISTINCT i.order_id, p.product_category_name
    FROM silver_order_items i LEFT JOIN silver_products p ON p.product_id = i.product_id WHERE i.is_deleted IS DISTINCT FROM 1
), reviews AS (
    SELECT product_category_name, (review_score < 3)::INT AS poor,
           list_distinct(regexp_extract_all(lower(concat_ws(chr(10), review_comment_title, review_comment_message)), '\p{L}[\p{L}\p{M}]*')) AS words
    FROM silver_reviews r LEFT JOIN sold s ON s.order_id = r.order_id
    WHERE r.is_deleted IS DISTINCT FROM 1 AND review_score IS NOT NULL
), categories AS (
    SELECT product_category_name, avg(poor) AS share FROM reviews WHERE len(words) > 0 GROUP BY ALL
)
SELECT w.product_category_name, word, count(*) AS reviews, sum(poor) AS poor_reviews, avg(poor) / nullif(any_value(share), 0) AS lift
FROM (SELECT product_category_name, poor, unnest(words) AS word FROM reviews) w
JOIN categories c ON c.product_category_name IS NOT DISTINCT FROM w.product_category_name
GROUP BY w.product_category_name, word
