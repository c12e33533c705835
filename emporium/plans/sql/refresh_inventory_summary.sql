-- uses: silver_inventory, inventory_summary
-- After every stock file: the summary equals the one over the final inventory.
SELECT warehouse_id, product_id, total_available_stock, total_reserved_stock FROM inventory_summary
