-- uses: silver_orders, silver_order_items, silver_products, silver_customers
SELECT grouping(product_category_name) = 0 AS by_category, grouping(customer_state) = 0 AS by_state, grouping(purchase_month) = 0 AS by_month,
       product_category_name, customer_state, purchase_month,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_unique_id) AS buyers, count(*) AS items, sum(price + freight_value) AS sales
FROM (SELECT i.*, p.product_category_name, c.customer_state, c.customer_unique_id, date_trunc('month', o.order_purchase_timestamp)::DATE AS purchase_month
      FROM silver_order_items i JOIN silver_orders o ON o.order_id = i.order_id
      LEFT JOIN silver_products p ON p.product_id = i.product_id LEFT JOIN silver_customers c ON c.customer_id = o.customer_id
      WHERE i.is_deleted IS DISTINCT FROM 1 AND o.is_deleted IS DISTINCT FROM 1)
GROUP BY CUBE (product_category_name, customer_state, purchase_month)
