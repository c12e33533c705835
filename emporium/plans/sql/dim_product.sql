-- uses: silver_products
-- Product dimension: live current products.
SELECT product_id, product_category_name, product_name_lenght, product_description_lenght,
       product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm
FROM silver_products WHERE is_deleted IS DISTINCT FROM 1
