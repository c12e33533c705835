-- Row count and non-empty status of each landed shop table.
WITH c AS (
    SELECT 'shop_customers' AS table_name, count(*) AS row_count FROM shop_customers
    UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders
    UNION ALL SELECT 'order_lines', count(*) FROM order_lines
    UNION ALL SELECT 'order_payments', count(*) FROM order_payments
    UNION ALL SELECT 'order_reviews', count(*) FROM order_reviews
    UNION ALL SELECT 'shop_products', count(*) FROM shop_products
    UNION ALL SELECT 'shop_sellers', count(*) FROM shop_sellers
    UNION ALL SELECT 'stock_levels', count(*) FROM stock_levels
    UNION ALL SELECT 'shipments', count(*) FROM shipments
    UNION ALL SELECT 'geo_points', count(*) FROM geo_points
    UNION ALL SELECT 'carrier_pages', count(*) FROM carrier_pages
)
SELECT table_name, row_count, CASE WHEN row_count > 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM c
