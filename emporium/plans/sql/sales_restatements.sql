-- Builds every month-end report in full and compares each with the one before.
WITH months AS (
    SELECT m, lag(m) OVER (ORDER BY m) AS previous
    FROM (SELECT date_trunc('month', extracted_at)::DATE AS m FROM shop_orders UNION SELECT date_trunc('month', extracted_at)::DATE FROM order_lines)
), known_orders AS (
    SELECT m, trim(order_id, ' ') AS order_id, is_deleted, date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month
    FROM shop_orders JOIN months ON extracted_at < m + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY m, trim(order_id, ' ') ORDER BY updated_at DESC NULLS LAST, extracted_at DESC, is_deleted DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST) = 1
), known_lines AS (
    SELECT m, trim(order_id, ' ') AS order_id, order_item_id, is_deleted, coalesce(price + freight_value, 0) AS value
    FROM order_lines JOIN months ON extracted_at < m + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY m, trim(order_id, ' '), order_item_id ORDER BY extracted_at DESC, is_deleted DESC NULLS LAST, price DESC NULLS LAST, freight_value DESC NULLS LAST) = 1
), reports AS (
    SELECT m, previous, order_id, order_item_id, purchase_month, value
    FROM known_lines l JOIN known_orders o USING (m, order_id) JOIN months USING (m)
    WHERE l.is_deleted IS DISTINCT FROM 1 AND o.is_deleted IS DISTINCT FROM 1 AND purchase_month IS NOT NULL
), steps AS (
    SELECT coalesce(n.m, o.next) AS report_month, coalesce(n.purchase_month, o.purchase_month) AS purchase_month, n.value AS new, o.value AS old
    FROM reports n FULL JOIN (SELECT r.*, f.m AS next FROM reports r JOIN months f ON f.previous = r.m) o
    ON n.m = o.next AND n.order_id = o.order_id AND n.order_item_id = o.order_item_id AND n.purchase_month = o.purchase_month
)
SELECT purchase_month, report_month, count(*) FILTER (new IS NULL OR old IS NULL OR abs(new - old) >= 0.005) AS lines_changed,
       coalesce(sum(new) FILTER (old IS NULL), 0) AS added, coalesce(sum(old) FILTER (new IS NULL), 0) AS removed,
       coalesce(sum(new - old) FILTER (abs(new - old) >= 0.005), 0) AS corrected, coalesce(sum(new), 0) AS sales
FROM steps GROUP BY ALL HAVING lines_changed > 0
