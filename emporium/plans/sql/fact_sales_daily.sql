-- uses: silver_orders, silver_order_items, silver_shipment, silver_reviews, latest_review_per_order, fact_sales
-- Daily sales mart: per purchase date, distinct orders, lines, money totals, per-line averages.
SELECT purchase_date, purchase_year, purchase_month,
       count(DISTINCT order_id) AS total_orders,
       count(*) AS total_items_sold,
       CAST(sum(CAST(total_order_value AS DECIMAL(20,4))) AS DOUBLE) AS total_sales,
       CAST(avg(CAST(total_order_value AS DECIMAL(20,4))) AS DOUBLE) AS average_order_value,
       CAST(sum(CAST(freight_value AS DECIMAL(20,4))) AS DOUBLE) AS total_freight,
       avg(delivery_days) AS average_delivery_days,
       count(*) FILTER (WHERE late_delivery_flag = 'Yes') AS late_deliveries
FROM fact_sales
GROUP BY purchase_date, purchase_year, purchase_month
