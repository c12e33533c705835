-- Shipment ids occurring in more than one landed row (NULL counts as one value).
SELECT count(*) FILTER (WHERE n > 1) AS violations
FROM (SELECT shipment_id, count(*) AS n FROM shipments GROUP BY shipment_id)
