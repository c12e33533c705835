-- Each product's operation from its last daily manifest entry.
WITH c AS (
    SELECT trim(product_id, ' ') AS product_id, updated_at, is_deleted, extracted_at, CAST(extracted_at AS DATE) AS batch
    FROM shop_products
), pb AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id, batch ORDER BY updated_at DESC NULLS LAST, extracted_at DESC, is_deleted ASC NULLS FIRST) AS rn
        FROM c
    ) WHERE rn = 1
), last_batch AS (
    SELECT product_id, max(batch) AS batch, min(batch) AS first_batch FROM pb GROUP BY product_id
), st AS (
    SELECT l.product_id, l.batch, l.first_batch, b.is_deleted,
           row_number() OVER (PARTITION BY l.product_id ORDER BY b.updated_at DESC NULLS LAST, b.batch DESC) AS rn
    FROM last_batch l JOIN pb b ON b.product_id = l.product_id
)
SELECT product_id,
       CASE WHEN is_deleted = 1 THEN 'DELETE' WHEN batch = first_batch THEN 'INSERT' ELSE 'UPDATE' END AS operation
FROM st WHERE rn = 1
