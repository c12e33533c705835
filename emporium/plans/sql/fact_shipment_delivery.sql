-- uses: silver_shipment_vendor_status, silver_shipment_tracking_events, latest_tracking_event
-- Delivery fact as of midnight after the newest landed page.
WITH run AS (
    SELECT CAST(CAST(max(fetched_at) AS DATE) + 1 AS TIMESTAMP) AS as_of FROM carrier_pages
)
SELECT v.tracking_number, v.vendor_shipment_id, v.carrier, v.status, v.estimated_delivery, v.last_updated,
       e.current_location, e.last_event_timestamp,
       CASE WHEN upper(trim(v.status, ' ')) = 'DELIVERED' THEN 1 ELSE 0 END AS is_delivered,
       CASE WHEN upper(trim(v.status, ' ')) IN ('IN_TRANSIT', 'OUT_FOR_DELIVERY') THEN 1 ELSE 0 END AS is_in_transit,
       CASE WHEN run.as_of > v.estimated_delivery AND upper(trim(v.status, ' ')) <> 'DELIVERED' THEN 1 ELSE 0 END AS is_delayed,
       date_diff('day', CAST(v.estimated_delivery AS DATE), CAST(e.last_event_timestamp AS DATE)) AS delivery_delay_days
FROM silver_shipment_vendor_status v
CROSS JOIN run
LEFT JOIN latest_tracking_event e ON e.tracking_number IS NOT DISTINCT FROM v.tracking_number
