-- uses: silver_inventory
-- Inventory dimension: one row per inventory id from the latest snapshot row.
SELECT * FROM silver_inventory
