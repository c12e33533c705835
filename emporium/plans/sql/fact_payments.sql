-- uses: silver_orders, silver_payments, payments_per_order
-- Payment fact: one row per live order with live payments.
SELECT p.order_id, o.customer_id, p.payment_type, p.payment_installments, p.payment_value,
       o.order_status, o.order_purchase_timestamp,
       CAST(o.order_purchase_timestamp AS DATE) AS purchase_date,
       year(o.order_purchase_timestamp) AS purchase_year, month(o.order_purchase_timestamp) AS purchase_month
FROM payments_per_order p
JOIN (SELECT * FROM silver_orders WHERE is_deleted IS DISTINCT FROM 1) o ON o.order_id = p.order_id
