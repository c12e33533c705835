-- Delivered orders whose carrier date is after the customer date.
SELECT count(*) FILTER (WHERE upper(trim(order_status, ' ')) = 'DELIVERED'
                          AND order_delivered_carrier_date > order_delivered_customer_date) AS violations
FROM shop_orders
