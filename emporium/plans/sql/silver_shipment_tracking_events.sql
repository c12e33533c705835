-- One row per tracking event id, from the page fetched last (then the greatest page name).
WITH entries AS (
    SELECT p.page_file, p.fetched_at, unnest(p.data) AS s FROM carrier_pages p
), events AS (
    SELECT page_file, fetched_at, s.vendor_shipment_id AS vendor_shipment_id,
           s.tracking_number AS tracking_number, unnest(s.tracking_events) AS e
    FROM entries
), parsed AS (
    SELECT trim(vendor_shipment_id, ' ') AS vendor_shipment_id, trim(tracking_number, ' ') AS tracking_number,
           trim(e.event_id, ' ') AS event_id, trim(e.status, ' ') AS status,
           CASE WHEN regexp_full_match(trim(e.timestamp, ' '), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
                THEN TRY_CAST(substr(trim(e.timestamp, ' '), 1, 10) || ' ' || substr(trim(e.timestamp, ' '), 12, 8) AS TIMESTAMP)
                WHEN regexp_full_match(trim(e.timestamp, ' '), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN TRY_CAST(trim(e.timestamp, ' ') AS TIMESTAMP) END AS event_timestamp,
           trim(e.location, ' ') AS location, fetched_at, trim(page_file, ' ') AS page_file
    FROM events
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY fetched_at DESC, page_file DESC) AS rn FROM parsed
)
SELECT vendor_shipment_id, tracking_number, event_id, status, event_timestamp, location
FROM ranked WHERE rn = 1
