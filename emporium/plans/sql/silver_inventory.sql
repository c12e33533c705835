-- Current inventory: the row from the greatest source file per inventory_id, cleaned and typed.
WITH cleaned AS (
    SELECT trim(inventory_id, ' ') AS inventory_id, trim(warehouse_id, ' ') AS warehouse_id,
           array_to_string(list_transform(string_split(lower(trim(warehouse_city, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS warehouse_city,
           upper(trim(warehouse_state, ' ')) AS warehouse_state, trim(product_id, ' ') AS product_id,
           available_stock, reserved_stock, safety_stock, reorder_level,
           upper(trim(inventory_status, ' ')) AS inventory_status,
           CASE WHEN regexp_full_match(trim(last_updated, ' '), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
                THEN TRY_CAST(trim(last_updated, ' ') AS TIMESTAMP) END AS last_updated,
           source_file
    FROM stock_levels
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY inventory_id ORDER BY source_file DESC,
                                 warehouse_id ASC NULLS FIRST, warehouse_city ASC NULLS FIRST, warehouse_state ASC NULLS FIRST, product_id ASC NULLS FIRST, available_stock ASC NULLS FIRST, reserved_stock ASC NULLS FIRST, safety_stock ASC NULLS FIRST, reorder_level ASC NULLS FIRST, inventory_status ASC NULLS FIRST, last_updated ASC NULLS FIRST, source_file ASC NULLS FIRST) AS rn FROM cleaned
)
SELECT inventory_id, warehouse_id, warehouse_city, warehouse_state, product_id, available_stock,
       reserved_stock, safety_stock, reorder_level, inventory_status, last_updated
FROM ranked WHERE rn = 1
