-- uses: silver_products
-- Product ids whose current version is live.
SELECT product_id FROM silver_products WHERE is_deleted IS DISTINCT FROM 1
