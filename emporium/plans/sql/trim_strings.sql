-- Seller extracts with spaces stripped from both ends of every string column.
SELECT trim(seller_id, ' ') AS seller_id, trim(seller_city, ' ') AS seller_city,
       trim(seller_state, ' ') AS seller_state, extracted_at
FROM shop_sellers
