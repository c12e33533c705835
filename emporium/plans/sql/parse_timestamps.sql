-- Per shipment time column: parsed, failed and NULL texts.
WITH v AS (
    SELECT 'shipped_timestamp' AS column_name, shipped_timestamp AS t FROM shipments
    UNION ALL SELECT 'delivered_timestamp', delivered_timestamp FROM shipments
), p AS (
    SELECT column_name, t,
           CASE WHEN regexp_full_match(trim(t, ' '), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN TRY_CAST(trim(t, ' ') AS TIMESTAMP) END AS ts
    FROM v
)
SELECT column_name, count(ts) AS parsed, count(*) FILTER (WHERE t IS NOT NULL AND ts IS NULL) AS failed,
       count(*) FILTER (WHERE t IS NULL) AS nulls
FROM p GROUP BY column_name
