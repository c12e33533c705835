-- uses: silver_products
-- Current product ids left after removing tombstoned ones.
SELECT product_id FROM silver_products WHERE is_deleted IS DISTINCT FROM 1
