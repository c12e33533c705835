-- uses: silver_shipment_tracking_events
-- Tracking event fact: one row per distinct event with its date.
SELECT event_id, tracking_number, vendor_shipment_id, status, event_timestamp, location,
       CAST(event_timestamp AS DATE) AS event_date
FROM silver_shipment_tracking_events
