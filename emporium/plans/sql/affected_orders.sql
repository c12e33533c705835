-- Orders touched since September 2018, through extracts or through shipment files that landed since.
WITH files AS (
    SELECT source_file FROM file_landings GROUP BY source_file HAVING max(landed_at) > TIMESTAMP '2018-09-01'
), changed AS (
    SELECT * FROM shipments WHERE source_file IN (SELECT source_file FROM files)
), previous AS (
    SELECT order_id FROM (
        SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY source_file DESC, order_id NULLS FIRST) AS rn
        FROM shipments
        WHERE source_file NOT IN (SELECT source_file FROM files)
          AND shipment_id IN (SELECT shipment_id FROM changed)
    ) WHERE rn = 1
), ids AS (
    SELECT order_id FROM shop_orders WHERE extracted_at > TIMESTAMP '2018-09-01'
    UNION SELECT order_id FROM order_lines WHERE extracted_at > TIMESTAMP '2018-09-01'
    UNION SELECT order_id FROM order_payments WHERE extracted_at > TIMESTAMP '2018-09-01'
    UNION SELECT order_id FROM order_reviews WHERE extracted_at > TIMESTAMP '2018-09-01'
    UNION SELECT order_id FROM changed
    UNION SELECT order_id FROM previous
)
SELECT DISTINCT order_id FROM ids WHERE order_id IS NOT NULL
