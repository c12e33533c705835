-- uses: silver_inventory
-- Current inventory at or below its reorder level, not discontinued.
SELECT inventory_id, warehouse_id, product_id, available_stock, reorder_level, reorder_level - available_stock AS shortfall
FROM silver_inventory
WHERE available_stock <= reorder_level AND inventory_status IS DISTINCT FROM 'DISCONTINUED'
