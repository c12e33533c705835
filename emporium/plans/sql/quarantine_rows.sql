-- uses: silver_customers, silver_orders, silver_order_items, silver_payments, silver_reviews, silver_sellers, silver_inventory, silver_shipment
SELECT * FROM (
    SELECT 'shop_customers' AS table_name, concat_ws('|', customer_id) AS record_key, unnest([CASE WHEN customer_unique_id IS NULL THEN 'customer_unique_id' END, CASE WHEN customer_city IS NULL THEN 'customer_city' END, CASE WHEN customer_state IS NULL THEN 'customer_state' END]) AS column_name FROM silver_customers
    UNION ALL SELECT 'shop_orders' AS table_name, concat_ws('|', order_id) AS record_key, unnest([CASE WHEN customer_id IS NULL THEN 'customer_id' END, CASE WHEN order_status IS NULL THEN 'order_status' END, CASE WHEN order_purchase_timestamp IS NULL THEN 'order_purchase_timestamp' END, CASE WHEN order_estimated_delivery_date IS NULL THEN 'order_estimated_delivery_date' END]) AS column_name FROM silver_orders
    UNION ALL SELECT 'order_lines' AS table_name, concat_ws('|', order_id, order_item_id) AS record_key, unnest([CASE WHEN product_id IS NULL THEN 'product_id' END, CASE WHEN seller_id IS NULL THEN 'seller_id' END, CASE WHEN shipping_limit_date IS NULL THEN 'shipping_limit_date' END, CASE WHEN price IS NULL THEN 'price' END, CASE WHEN freight_value IS NULL THEN 'freight_value' END]) AS column_name FROM silver_order_items
    UNION ALL SELECT 'order_payments' AS table_name, concat_ws('|', order_id, payment_sequential) AS record_key, unnest([CASE WHEN payment_type IS NULL THEN 'payment_type' END, CASE WHEN payment_installments IS NULL THEN 'payment_installments' END, CASE WHEN payment_value IS NULL THEN 'payment_value' END]) AS column_name FROM silver_payments
    UNION ALL SELECT 'order_reviews' AS table_name, concat_ws('|', review_id, order_id) AS record_key, unnest([CASE WHEN review_score IS NULL THEN 'review_score' END, CASE WHEN review_creation_date IS NULL THEN 'review_creation_date' END, CASE WHEN review_answer_timestamp IS NULL THEN 'review_answer_timestamp' END]) AS column_name FROM silver_reviews
    UNION ALL SELECT 'shop_sellers' AS table_name, concat_ws('|', seller_id) AS record_key, unnest([CASE WHEN seller_zip_code_prefix IS NULL THEN 'seller_zip_code_prefix' END, CASE WHEN seller_city IS NULL THEN 'seller_city' END, CASE WHEN seller_state IS NULL THEN 'seller_state' END]) AS column_name FROM silver_sellers
    UNION ALL SELECT 'stock_levels' AS table_name, concat_ws('|', inventory_id) AS record_key, unnest([CASE WHEN warehouse_id IS NULL THEN 'warehouse_id' END, CASE WHEN warehouse_city IS NULL THEN 'warehouse_city' END, CASE WHEN warehouse_state IS NULL THEN 'warehouse_state' END, CASE WHEN product_id IS NULL THEN 'product_id' END, CASE WHEN available_stock IS NULL THEN 'available_stock' END, CASE WHEN reserved_stock IS NULL THEN 'reserved_stock' END, CASE WHEN safety_stock IS NULL THEN 'safety_stock' END, CASE WHEN reorder_level IS NULL THEN 'reorder_level' END, CASE WHEN inventory_status IS NULL THEN 'inventory_status' END]) AS column_name FROM silver_inventory
    UNION ALL SELECT 'shipments' AS table_name, concat_ws('|', shipment_id) AS record_key, unnest([CASE WHEN tracking_number IS NULL THEN 'tracking_number' END, CASE WHEN order_id IS NULL THEN 'order_id' END, CASE WHEN order_item_id IS NULL THEN 'order_item_id' END, CASE WHEN product_id IS NULL THEN 'product_id' END, CASE WHEN seller_id IS NULL THEN 'seller_id' END, CASE WHEN warehouse_id IS NULL THEN 'warehouse_id' END, CASE WHEN warehouse_city IS NULL THEN 'warehouse_city' END, CASE WHEN warehouse_state IS NULL THEN 'warehouse_state' END, CASE WHEN carrier_name IS NULL THEN 'carrier_name' END, CASE WHEN shipping_cost IS NULL THEN 'shipping_cost' END, CASE WHEN shipment_status IS NULL THEN 'shipment_status' END]) AS column_name FROM silver_shipment
) WHERE column_name IS NOT NULL
