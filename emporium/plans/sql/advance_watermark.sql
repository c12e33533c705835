-- Gold watermark on a first run: the newest landing time over the database extracts.
SELECT max(extracted_at) AS watermark FROM (
    SELECT extracted_at FROM shop_customers UNION ALL SELECT extracted_at FROM shop_orders
    UNION ALL SELECT extracted_at FROM order_lines UNION ALL SELECT extracted_at FROM order_payments
    UNION ALL SELECT extracted_at FROM order_reviews UNION ALL SELECT extracted_at FROM shop_products
    UNION ALL SELECT extracted_at FROM shop_sellers
)
