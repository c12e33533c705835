-- Newest incremental value per landed source table (created_at for order lines).
SELECT 'shop_customers' AS table_name, max(updated_at) AS watermark FROM shop_customers
UNION ALL SELECT 'shop_orders', max(updated_at) FROM shop_orders
UNION ALL SELECT 'order_lines', max(created_at) FROM order_lines
UNION ALL SELECT 'order_payments', max(updated_at) FROM order_payments
UNION ALL SELECT 'order_reviews', max(updated_at) FROM order_reviews
UNION ALL SELECT 'shop_products', max(updated_at) FROM shop_products
UNION ALL SELECT 'shop_sellers', max(updated_at) FROM shop_sellers
