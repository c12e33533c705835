-- Per landed page: shipment entries and pagination fields.
SELECT page_file, fetched_at, coalesce(len(data), 0) AS shipments,
       pagination.total_records AS total_records, pagination."offset" AS record_offset
FROM carrier_pages
