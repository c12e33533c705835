-- Every inventory and shipment id of each export file, with its values here and in the file before that had it.
WITH landings AS (
    SELECT source_file, max(landed_at) AS changed_at FROM file_landings GROUP BY source_file
), rows AS (
    SELECT 'stock_levels' AS source_table, source_file, trim(inventory_id, ' ') AS record_id, NULL::VARCHAR AS order_id,
           trim(warehouse_id, ' ') AS warehouse_id, trim(product_id, ' ') AS product_id
    FROM stock_levels
    UNION ALL
    SELECT 'shipments', source_file, trim(shipment_id, ' '), trim(order_id, ' '), trim(warehouse_id, ' '), trim(product_id, ' ')
    FROM shipments
), one AS (
    SELECT * FROM rows
    QUALIFY row_number() OVER (
        PARTITION BY source_table, source_file, record_id
        ORDER BY product_id NULLS LAST, order_id NULLS FIRST, warehouse_id NULLS FIRST
    ) = 1
)
SELECT source_table, source_file, record_id,
       CASE WHEN row_number() OVER w = 1 THEN 'INSERT' ELSE 'UPDATE' END AS operation,
       lag(order_id) OVER w AS old_order_id, order_id AS new_order_id,
       lag(warehouse_id) OVER w AS old_warehouse_id, warehouse_id AS new_warehouse_id,
       lag(product_id) OVER w AS old_product_id, product_id AS new_product_id, changed_at
FROM one LEFT JOIN landings USING (source_file)
WINDOW w AS (PARTITION BY source_table, record_id ORDER BY source_file)
