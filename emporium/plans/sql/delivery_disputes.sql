-- uses: silver_shipment, silver_shipment_vendor_status
SELECT * FROM (
    SELECT shipment_id, order_id, s.tracking_number,
           upper(trim(shipment_status, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ')) AS shop_status,
           upper(trim(v.status, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ')) AS carrier_status,
           v.last_updated AS carrier_last_updated,
           CASE WHEN shop_status IS NOT DISTINCT FROM 'DELIVERED' THEN 'SHOP' ELSE 'CARRIER' END AS claimed_by
    FROM silver_shipment s JOIN silver_shipment_vendor_status v ON v.tracking_number = s.tracking_number
)
WHERE (shop_status IS NOT DISTINCT FROM 'DELIVERED') <> (carrier_status IS NOT DISTINCT FROM 'DELIVERED')
