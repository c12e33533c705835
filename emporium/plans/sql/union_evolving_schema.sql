-- Customer extracts: rows landed before 2018 read NULL loyalty points.
SELECT customer_id, CAST(NULL AS BIGINT) AS loyalty_points, extracted_at FROM shop_customers
WHERE extracted_at < TIMESTAMP '2018-01-01 00:00:00'
UNION ALL
SELECT customer_id, loyalty_points, extracted_at FROM shop_customers
WHERE NOT (extracted_at < TIMESTAMP '2018-01-01 00:00:00') OR extracted_at IS NULL
