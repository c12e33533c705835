-- Order statuses outside the allowed list after trimming spaces and upper-casing.
SELECT count(*) FILTER (WHERE upper(trim(order_status, ' ')) NOT IN
       ('APPROVED', 'CANCELED', 'CREATED', 'DELIVERED', 'INVOICED', 'PROCESSING', 'SHIPPED', 'UNAVAILABLE')) AS violations
FROM shop_orders
