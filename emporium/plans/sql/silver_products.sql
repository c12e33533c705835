-- Current products: newest version per product_id, strings trimmed, no case changes.
WITH cleaned AS (
    SELECT trim(product_id, ' ') AS product_id, trim(product_category_name, ' ') AS product_category_name,
           product_name_lenght, product_description_lenght, product_photos_qty, product_weight_g,
           product_length_cm, product_height_cm, product_width_cm,
           created_at, updated_at, is_deleted, extracted_at
    FROM shop_products
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC NULLS LAST, extracted_at DESC,
                                 product_category_name ASC NULLS FIRST, product_name_lenght ASC NULLS FIRST, product_description_lenght ASC NULLS FIRST, product_photos_qty ASC NULLS FIRST, product_weight_g ASC NULLS FIRST, product_length_cm ASC NULLS FIRST, product_height_cm ASC NULLS FIRST, product_width_cm ASC NULLS FIRST, created_at ASC NULLS FIRST, updated_at ASC NULLS FIRST, is_deleted ASC NULLS FIRST, extracted_at ASC NULLS FIRST) AS rn
    FROM cleaned
)
SELECT product_id, product_category_name, product_name_lenght, product_description_lenght,
       product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm,
       created_at, updated_at, is_deleted
FROM ranked WHERE rn = 1
