-- uses: silver_orders, silver_order_items, silver_shipment, silver_reviews, latest_review_per_order
-- Sales fact: live lines with their live order, shipments (left) and latest review (left).
WITH o AS (
    SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
           order_delivered_customer_date, order_estimated_delivery_date
    FROM silver_orders WHERE is_deleted IS DISTINCT FROM 1
), i AS (
    SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value
    FROM silver_order_items WHERE is_deleted IS DISTINCT FROM 1
), s AS (
    SELECT order_id, order_item_id, carrier_name, shipping_cost, shipment_status,
           CASE WHEN regexp_full_match(shipped_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN TRY_CAST(shipped_timestamp AS TIMESTAMP) END AS shipped_timestamp,
           CASE WHEN regexp_full_match(delivered_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN TRY_CAST(delivered_timestamp AS TIMESTAMP) END AS delivered_timestamp
    FROM silver_shipment
), j AS (
    SELECT i.*, o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at,
           o.order_delivered_customer_date, o.order_estimated_delivery_date,
           s.carrier_name, s.shipping_cost, s.shipment_status, s.shipped_timestamp, s.delivered_timestamp,
           r.review_score, r.review_creation_date, r.review_answer_timestamp,
           date_diff('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS delivery_days,
           date_diff('day', CAST(o.order_estimated_delivery_date AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS delivery_delay_days
    FROM i JOIN o ON i.order_id = o.order_id
    LEFT JOIN s ON s.order_id = i.order_id AND s.order_item_id = i.order_item_id
    LEFT JOIN latest_review_per_order r ON r.order_id = i.order_id
)
SELECT order_id, order_item_id, customer_id, product_id, seller_id, order_status, order_purchase_timestamp,
       order_approved_at, order_delivered_customer_date, order_estimated_delivery_date, shipping_limit_date,
       price, freight_value, carrier_name, shipping_cost, shipment_status, shipped_timestamp, delivered_timestamp,
       review_score, review_creation_date, review_answer_timestamp,
       price + freight_value AS total_order_value,
       CAST(order_purchase_timestamp AS DATE) AS purchase_date,
       year(order_purchase_timestamp) AS purchase_year,
       month(order_purchase_timestamp) AS purchase_month,
       delivery_days, delivery_delay_days,
       CASE WHEN order_delivered_customer_date IS NULL THEN 'Pending'
            WHEN delivery_delay_days > 0 THEN 'Yes' ELSE 'No' END AS late_delivery_flag,
       CASE WHEN review_score IS NULL THEN 'No Review' WHEN review_score >= 4 THEN 'Good'
            WHEN review_score = 3 THEN 'Average' ELSE 'Poor' END AS review_category
FROM j
