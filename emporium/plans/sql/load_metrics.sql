-- uses: silver_orders
-- Rows read, current keys and current tombstones of the order load.
SELECT (SELECT count(*) FROM shop_orders) AS rows_read,
       (SELECT count(*) FROM silver_orders) AS rows_current,
       (SELECT count(*) FROM silver_orders WHERE is_deleted = 1) AS tombstones
