-- Current order lines: the latest landed version per (order_id, order_item_id).
WITH cleaned AS (
    SELECT trim(order_id, ' ') AS order_id, order_item_id, trim(product_id, ' ') AS product_id,
           trim(seller_id, ' ') AS seller_id, shipping_limit_date, price, freight_value,
           created_at, is_deleted, extracted_at
    FROM order_lines
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY extracted_at DESC,
                                 product_id ASC NULLS FIRST, seller_id ASC NULLS FIRST, shipping_limit_date ASC NULLS FIRST, price ASC NULLS FIRST, freight_value ASC NULLS FIRST, created_at ASC NULLS FIRST, is_deleted ASC NULLS FIRST, extracted_at ASC NULLS FIRST) AS rn
    FROM cleaned
)
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value,
       created_at, is_deleted
FROM ranked WHERE rn = 1
