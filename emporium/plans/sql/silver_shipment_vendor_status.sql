-- Latest carrier-reported entry per tracking number over all landed pages.
WITH entries AS (
    SELECT p.page_file, p.fetched_at, unnest(p.data) AS s FROM carrier_pages p
), parsed AS (
    SELECT trim(s.vendor_shipment_id, ' ') AS vendor_shipment_id,
           trim(s.tracking_number, ' ') AS tracking_number,
           trim(s.carrier, ' ') AS carrier, trim(s.status, ' ') AS status,
           CASE WHEN regexp_full_match(trim(s.estimated_delivery, ' '), '\d{4}-\d{2}-\d{2}')
                THEN TRY_CAST(trim(s.estimated_delivery, ' ') AS TIMESTAMP) END AS estimated_delivery,
           CASE WHEN regexp_full_match(trim(s.last_updated, ' '), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
                THEN TRY_CAST(substr(trim(s.last_updated, ' '), 1, 10) || ' ' || substr(trim(s.last_updated, ' '), 12, 8) AS TIMESTAMP)
                WHEN regexp_full_match(trim(s.last_updated, ' '), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN TRY_CAST(trim(s.last_updated, ' ') AS TIMESTAMP) END AS last_updated,
           fetched_at, trim(page_file, ' ') AS page_file
    FROM entries
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY tracking_number
                                 ORDER BY last_updated DESC NULLS LAST, fetched_at DESC, page_file DESC) AS rn
    FROM parsed
)
SELECT vendor_shipment_id, tracking_number, carrier, status, estimated_delivery, last_updated
FROM ranked WHERE rn = 1
