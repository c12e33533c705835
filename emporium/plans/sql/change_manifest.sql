-- Manifest of the order table over daily batches: per (batch day, order_id) the operation after the batch.
WITH c AS (
    SELECT trim(order_id, ' ') AS order_id, updated_at, is_deleted, extracted_at, CAST(extracted_at AS DATE) AS batch
    FROM shop_orders
), pb AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, batch ORDER BY updated_at DESC NULLS LAST, extracted_at DESC, is_deleted ASC NULLS FIRST) AS rn
        FROM c
    ) WHERE rn = 1
), st AS (
    SELECT a.order_id, a.batch, b.is_deleted,
           row_number() OVER (PARTITION BY a.order_id, a.batch ORDER BY b.updated_at DESC NULLS LAST, b.batch DESC) AS rn
    FROM pb a JOIN pb b ON a.order_id = b.order_id AND b.batch <= a.batch
), firsts AS (
    SELECT order_id, min(batch) AS first_batch FROM pb GROUP BY order_id
), times AS (
    SELECT batch, max(extracted_at) AS changed_at FROM c GROUP BY batch
)
SELECT st.batch AS change_date, st.order_id,
       CASE WHEN st.is_deleted = 1 THEN 'DELETE' WHEN st.batch = f.first_batch THEN 'INSERT' ELSE 'UPDATE' END AS operation,
       t.changed_at
FROM st JOIN firsts f ON f.order_id = st.order_id JOIN times t ON t.batch = st.batch
WHERE st.rn = 1
