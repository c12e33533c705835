-- Two landing runs: everything first, nothing new the second time; cursors at the newest incremental value.
WITH t AS (
    SELECT 'shop_customers' AS table_name, count(*) AS n, max(updated_at) AS w FROM shop_customers
    UNION ALL SELECT 'shop_orders', count(*), max(updated_at) FROM shop_orders
    UNION ALL SELECT 'order_lines', count(*), max(created_at) FROM order_lines
    UNION ALL SELECT 'order_payments', count(*), max(updated_at) FROM order_payments
    UNION ALL SELECT 'order_reviews', count(*), max(updated_at) FROM order_reviews
    UNION ALL SELECT 'shop_products', count(*), max(updated_at) FROM shop_products
    UNION ALL SELECT 'shop_sellers', count(*), max(updated_at) FROM shop_sellers
)
SELECT table_name, 1 AS run, n AS rows, strftime(w, '%Y-%m-%dT%H:%M:%S.%f') AS watermark FROM t
UNION ALL
SELECT table_name, 2, 0, strftime(w, '%Y-%m-%dT%H:%M:%S.%f') FROM t
