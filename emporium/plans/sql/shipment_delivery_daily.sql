-- uses: silver_shipment_vendor_status, silver_shipment_tracking_events, latest_tracking_event, fact_shipment_delivery
-- Shipment snapshot per carrier on the run date.
SELECT (SELECT CAST(max(fetched_at) AS DATE) + 1 FROM carrier_pages) AS snapshot_date, carrier,
       count(DISTINCT tracking_number) AS total_shipments,
       sum(is_delivered) AS delivered_shipments, sum(is_in_transit) AS in_transit_shipments,
       sum(is_delayed) AS delayed_shipments, avg(delivery_delay_days) AS avg_delivery_delay_days
FROM fact_shipment_delivery
GROUP BY carrier
