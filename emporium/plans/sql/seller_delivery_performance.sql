-- uses: silver_orders, silver_order_items
-- Per seller: lines, late lines and mean calendar days to delivery.
SELECT l.seller_id, count(*) AS lines,
       count(*) FILTER (WHERE CAST(o.order_delivered_customer_date AS DATE) > CAST(o.order_estimated_delivery_date AS DATE)) AS late_lines,
       avg(date_diff('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.order_delivered_customer_date AS DATE))) AS avg_delivery_days
FROM (SELECT * FROM silver_order_items WHERE is_deleted IS DISTINCT FROM 1) l
JOIN (SELECT * FROM silver_orders WHERE is_deleted IS DISTINCT FROM 1) o ON o.order_id = l.order_id
GROUP BY l.seller_id
