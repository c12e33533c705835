-- Current shipments: the row from the greatest source file per shipment_id, cleaned; times stay text.
WITH cleaned AS (
    SELECT trim(shipment_id, ' ') AS shipment_id, trim(tracking_number, ' ') AS tracking_number,
           trim(order_id, ' ') AS order_id, order_item_id, trim(product_id, ' ') AS product_id,
           trim(seller_id, ' ') AS seller_id, trim(warehouse_id, ' ') AS warehouse_id,
           array_to_string(list_transform(string_split(lower(trim(warehouse_city, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS warehouse_city,
           upper(trim(warehouse_state, ' ')) AS warehouse_state,
           array_to_string(list_transform(string_split(lower(trim(carrier_name, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS carrier_name,
           shipping_cost, upper(trim(shipment_status, ' ')) AS shipment_status,
           trim(shipped_timestamp, ' ') AS shipped_timestamp, trim(delivered_timestamp, ' ') AS delivered_timestamp,
           source_file
    FROM shipments
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY source_file DESC,
                                 tracking_number ASC NULLS FIRST, order_id ASC NULLS FIRST, order_item_id ASC NULLS FIRST, product_id ASC NULLS FIRST, seller_id ASC NULLS FIRST, warehouse_id ASC NULLS FIRST, warehouse_city ASC NULLS FIRST, warehouse_state ASC NULLS FIRST, carrier_name ASC NULLS FIRST, shipping_cost ASC NULLS FIRST, shipment_status ASC NULLS FIRST, shipped_timestamp ASC NULLS FIRST, delivered_timestamp ASC NULLS FIRST, source_file ASC NULLS FIRST) AS rn FROM cleaned
)
SELECT shipment_id, tracking_number, order_id, order_item_id, product_id, seller_id, warehouse_id,
       warehouse_city, warehouse_state, carrier_name, shipping_cost, shipment_status,
       shipped_timestamp, delivered_timestamp
FROM ranked WHERE rn = 1
