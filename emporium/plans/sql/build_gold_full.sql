-- uses: silver_customers, silver_orders, silver_order_items, silver_payments, silver_products, silver_sellers, silver_reviews, silver_inventory, silver_shipment, silver_shipment_vendor_status, silver_shipment_tracking_events, latest_review_per_order, latest_tracking_event, fact_sales, payments_per_order, fact_shipment_delivery
-- Rows per Gold table after a full build.
SELECT 'dim_customer' AS table_name, count(*) AS rows FROM silver_customers
UNION ALL SELECT 'dim_product', count(*) FROM silver_products WHERE is_deleted IS DISTINCT FROM 1
UNION ALL SELECT 'dim_seller', count(*) FROM silver_sellers WHERE is_deleted IS DISTINCT FROM 1
UNION ALL SELECT 'dim_inventory', count(*) FROM silver_inventory
UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales
UNION ALL SELECT 'fact_payments', count(*) FROM payments_per_order p JOIN silver_orders o ON o.order_id = p.order_id AND o.is_deleted IS DISTINCT FROM 1
UNION ALL SELECT 'fact_shipment_delivery', count(*) FROM fact_shipment_delivery
UNION ALL SELECT 'fact_tracking_event', count(*) FROM silver_shipment_tracking_events
UNION ALL SELECT 'fact_sales_daily', count(DISTINCT purchase_date) + count(DISTINCT CASE WHEN purchase_date IS NULL THEN 1 END) FROM fact_sales
UNION ALL SELECT 'inventory_summary', count(*) FROM (SELECT DISTINCT warehouse_id, product_id FROM silver_inventory)
UNION ALL SELECT 'shipment_delivery_daily', count(*) FROM (SELECT DISTINCT carrier FROM fact_shipment_delivery)
