-- uses: silver_shipment_tracking_events
-- Newest event per tracking number: greatest event time (NULL last), then greatest event_id.
SELECT tracking_number, event_id, location AS current_location, event_timestamp AS last_event_timestamp
FROM (
    SELECT *, row_number() OVER (PARTITION BY tracking_number
                                 ORDER BY event_timestamp DESC NULLS LAST, event_id DESC NULLS LAST,
                                          location ASC NULLS FIRST) AS rn
    FROM silver_shipment_tracking_events
) WHERE rn = 1
