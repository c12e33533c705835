-- Current payments: newest version per (order_id, payment_sequential), type upper-cased.
WITH cleaned AS (
    SELECT trim(order_id, ' ') AS order_id, payment_sequential,
           upper(trim(payment_type, ' ')) AS payment_type, payment_installments, payment_value,
           created_at, updated_at, is_deleted, extracted_at
    FROM order_payments
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id, payment_sequential
                                 ORDER BY updated_at DESC NULLS LAST, extracted_at DESC,
                                 payment_type ASC NULLS FIRST, payment_installments ASC NULLS FIRST, payment_value ASC NULLS FIRST, created_at ASC NULLS FIRST, updated_at ASC NULLS FIRST, is_deleted ASC NULLS FIRST, extracted_at ASC NULLS FIRST) AS rn
    FROM cleaned
)
SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value,
       created_at, updated_at, is_deleted
FROM ranked WHERE rn = 1
