-- Current orders: newest version per order_id, strings trimmed, status upper-cased, tombstones kept.
WITH cleaned AS (
    SELECT trim(order_id, ' ') AS order_id, trim(customer_id, ' ') AS customer_id,
           upper(trim(order_status, ' ')) AS order_status,
           order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
           order_delivered_customer_date, order_estimated_delivery_date,
           created_at, updated_at, is_deleted, extracted_at
    FROM shop_orders
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, extracted_at DESC,
                                 customer_id ASC NULLS FIRST, order_status ASC NULLS FIRST, order_purchase_timestamp ASC NULLS FIRST, order_approved_at ASC NULLS FIRST, order_delivered_carrier_date ASC NULLS FIRST, order_delivered_customer_date ASC NULLS FIRST, order_estimated_delivery_date ASC NULLS FIRST, created_at ASC NULLS FIRST, updated_at ASC NULLS FIRST, is_deleted ASC NULLS FIRST, extracted_at ASC NULLS FIRST) AS rn
    FROM cleaned
)
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
       created_at, updated_at, is_deleted
FROM ranked WHERE rn = 1
