-- uses: silver_shipment_tracking_events, silver_shipment_vendor_status
WITH events AS (
    SELECT tracking_number, event_timestamp, event_id, upper(trim(status, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ')) AS status
    FROM silver_shipment_tracking_events WHERE event_timestamp IS NOT NULL AND tracking_number IS NOT NULL
), legs AS (
    SELECT tracking_number, status AS from_status, lead(status) OVER w AS to_status,
           date_diff('second', event_timestamp, lead(event_timestamp) OVER w) / 3600 AS hours
    FROM events WINDOW w AS (PARTITION BY tracking_number ORDER BY event_timestamp, event_id)
)
SELECT upper(trim(carrier, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ')) AS carrier, from_status, to_status,
       count(*) AS legs, avg(hours) AS mean_hours, median(hours) AS median_hours
FROM legs LEFT JOIN silver_shipment_vendor_status USING (tracking_number)
WHERE hours IS NOT NULL
GROUP BY 1, 2, 3
