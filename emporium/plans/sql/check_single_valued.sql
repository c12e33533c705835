-- uses: silver_inventory
-- Warehouse and product groups with more than one distinct non-NULL status.
SELECT count(*) AS violations FROM (
    SELECT warehouse_id, product_id FROM silver_inventory
    GROUP BY warehouse_id, product_id HAVING count(DISTINCT inventory_status) > 1
)
