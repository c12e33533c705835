-- Products whose name length is not positive.
SELECT count(*) FILTER (WHERE product_name_lenght <= 0) AS violations FROM shop_products
