-- NULLs per required order column over the raw extracts.
SELECT * FROM (
    SELECT count(*) FILTER (WHERE order_id IS NULL) AS order_id,
           count(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
           count(*) FILTER (WHERE order_status IS NULL) AS order_status,
           count(*) FILTER (WHERE order_purchase_timestamp IS NULL) AS order_purchase_timestamp,
           count(*) FILTER (WHERE order_estimated_delivery_date IS NULL) AS order_estimated_delivery_date
    FROM shop_orders
) UNPIVOT (violations FOR column_name IN (order_id, customer_id, order_status, order_purchase_timestamp, order_estimated_delivery_date))
