-- uses: silver_order_items, silver_products, silver_sellers
-- Live lines whose product or seller has no live current parent (NULL ids are orphans).
WITH l AS (SELECT * FROM silver_order_items WHERE is_deleted IS DISTINCT FROM 1),
     p AS (SELECT product_id FROM silver_products WHERE is_deleted IS DISTINCT FROM 1),
     s AS (SELECT seller_id FROM silver_sellers WHERE is_deleted IS DISTINCT FROM 1)
SELECT 'product' AS rule, count(*) AS violations FROM l WHERE l.product_id IS NULL OR l.product_id NOT IN (SELECT product_id FROM p WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'seller', count(*) FROM l WHERE l.seller_id IS NULL OR l.seller_id NOT IN (SELECT seller_id FROM s WHERE seller_id IS NOT NULL)
