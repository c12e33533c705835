-- Shipment identifiers whose stored length differs from the expected one.
SELECT * FROM (
    SELECT count(*) FILTER (WHERE length(shipment_id) <> 12) AS shipment_id,
           count(*) FILTER (WHERE length(tracking_number) <> 17) AS tracking_number,
           count(*) FILTER (WHERE length(product_id) <> 32) AS product_id,
           count(*) FILTER (WHERE length(seller_id) <> 32) AS seller_id
    FROM shipments
) UNPIVOT (violations FOR column_name IN (shipment_id, tracking_number, product_id, seller_id))
