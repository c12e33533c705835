-- uses: silver_inventory
-- Stock totals per (warehouse_id, product_id) over the inventory dimension.
SELECT warehouse_id, min(warehouse_city) AS warehouse_city, min(warehouse_state) AS warehouse_state, product_id,
       sum(available_stock) AS total_available_stock, sum(reserved_stock) AS total_reserved_stock,
       sum(safety_stock) AS total_safety_stock, max(reorder_level) AS reorder_level,
       min(inventory_status) AS inventory_status, max(last_updated) AS last_updated
FROM silver_inventory
GROUP BY warehouse_id, product_id
