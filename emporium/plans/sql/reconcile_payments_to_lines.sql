-- uses: silver_payments, silver_order_items
-- Orders whose live paid total differs from the live line total by more than a cent.
WITH p AS (
    SELECT order_id, sum(CAST(payment_value AS DECIMAL(20,4))) AS paid
    FROM silver_payments WHERE is_deleted IS DISTINCT FROM 1 GROUP BY order_id
), b AS (
    SELECT order_id, sum(coalesce(CAST(price AS DECIMAL(20,4)), 0) + coalesce(CAST(freight_value AS DECIMAL(20,4)), 0)) AS billed
    FROM silver_order_items WHERE is_deleted IS DISTINCT FROM 1 GROUP BY order_id
), j AS (
    SELECT coalesce(p.order_id, b.order_id) AS order_id, coalesce(p.paid, 0) AS paid, coalesce(b.billed, 0) AS billed
    FROM p FULL OUTER JOIN b ON p.order_id = b.order_id
)
SELECT order_id, CAST(paid AS DOUBLE) AS paid, CAST(billed AS DOUBLE) AS billed FROM j WHERE abs(paid - billed) > 0.01
