-- uses: silver_sellers
-- Seller dimension: live current sellers.
SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state
FROM silver_sellers WHERE is_deleted IS DISTINCT FROM 1
