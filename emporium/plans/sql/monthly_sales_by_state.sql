-- uses: silver_orders, silver_order_items, silver_customers
-- Orders, lines and sales per customer state and purchase month.
SELECT c.customer_state, year(o.order_purchase_timestamp) AS purchase_year, month(o.order_purchase_timestamp) AS purchase_month,
       count(DISTINCT l.order_id) AS orders, count(*) AS items,
       CAST(sum(CAST(l.price + l.freight_value AS DECIMAL(20,4))) AS DOUBLE) AS sales
FROM (SELECT * FROM silver_order_items WHERE is_deleted IS DISTINCT FROM 1) l
JOIN (SELECT * FROM silver_orders WHERE is_deleted IS DISTINCT FROM 1) o ON o.order_id = l.order_id
JOIN silver_customers c ON c.customer_id = o.customer_id
GROUP BY ALL
