-- uses: silver_orders, silver_order_items
-- Current lines whose line or order is a tombstone.
SELECT l.order_id, l.order_item_id
FROM silver_order_items l LEFT JOIN silver_orders o ON o.order_id = l.order_id
WHERE l.is_deleted = 1 OR o.is_deleted = 1
