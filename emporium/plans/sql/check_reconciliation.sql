-- uses: silver_orders, silver_order_items, silver_shipment, silver_reviews, latest_review_per_order, fact_sales, fact_sales_daily
-- Sales fact totals against the daily mart totals, per measure (money rounded to 2 places).
WITH d AS (
    SELECT CAST(round(sum(CAST(total_order_value AS DECIMAL(38,4))), 2) AS VARCHAR) AS total_sales,
           CAST(count(DISTINCT order_id) AS VARCHAR) AS total_orders,
           CAST(count(*) AS VARCHAR) AS total_items_sold,
           CAST(round(sum(CAST(freight_value AS DECIMAL(38,4))), 2) AS VARCHAR) AS total_freight,
           CAST(count(*) FILTER (WHERE late_delivery_flag = 'Yes') AS VARCHAR) AS late_deliveries
    FROM fact_sales
), m AS (
    SELECT CAST(round(sum(CAST(total_sales AS DECIMAL(38,4))), 2) AS VARCHAR) AS total_sales,
           CAST(sum(total_orders) AS VARCHAR) AS total_orders,
           CAST(sum(total_items_sold) AS VARCHAR) AS total_items_sold,
           CAST(round(sum(CAST(total_freight AS DECIMAL(38,4))), 2) AS VARCHAR) AS total_freight,
           CAST(sum(late_deliveries) AS VARCHAR) AS late_deliveries
    FROM fact_sales_daily
), dl AS (SELECT * FROM d UNPIVOT (detail FOR measure IN (total_sales, total_orders, total_items_sold, total_freight, late_deliveries))),
   ml AS (SELECT * FROM m UNPIVOT (mart FOR measure IN (total_sales, total_orders, total_items_sold, total_freight, late_deliveries)))
SELECT dl.measure, dl.detail, ml.mart,
       CASE WHEN dl.detail IS NOT DISTINCT FROM ml.mart THEN 'PASS' ELSE 'FAIL' END AS status
FROM dl JOIN ml ON dl.measure = ml.measure
