-- Without a watermark, every order row.
SELECT order_id, updated_at, extracted_at FROM shop_orders
