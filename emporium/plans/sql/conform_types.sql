-- Values of each payment column that do not convert to its conformed type.
SELECT * FROM (VALUES
    ('order_id', 'string', 0), ('payment_sequential', 'bigint', 0), ('payment_type', 'string', 0),
    ('payment_installments', 'bigint', 0),
    ('payment_value', 'decimal(12,2)', (SELECT count(*) FROM order_payments WHERE payment_value IS NOT NULL AND TRY_CAST(payment_value AS DECIMAL(12,2)) IS NULL)),
    ('created_at', 'timestamp_ntz', 0), ('updated_at', 'timestamp_ntz', 0), ('is_deleted', 'bigint', 0)
) AS t(column_name, target_type, failed)
