-- One row per shipment entry of every landed page, text as landed.
WITH e AS (SELECT page_file, fetched_at, unnest(data) AS s FROM carrier_pages)
SELECT page_file, fetched_at, s.vendor_shipment_id, s.tracking_number, s.carrier, s.status,
       s.estimated_delivery, s.last_updated, coalesce(len(s.tracking_events), 0) AS events
FROM e
