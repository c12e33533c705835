-- uses: silver_orders, silver_customers
-- People with at least two distinct live orders and their first purchase.
SELECT c.customer_unique_id, count(DISTINCT o.order_id) AS orders, min(o.order_purchase_timestamp) AS first_purchase
FROM (SELECT * FROM silver_orders WHERE is_deleted IS DISTINCT FROM 1) o
JOIN silver_customers c ON c.customer_id = o.customer_id
GROUP BY c.customer_unique_id
HAVING count(DISTINCT o.order_id) >= 2
