-- First 20 payments, by key, with a negative value or fewer than one installment.
SELECT order_id, payment_sequential, payment_value, payment_installments, extracted_at
FROM order_payments
WHERE payment_value < 0 OR payment_installments < 1
ORDER BY order_id, payment_sequential, extracted_at
LIMIT 20
