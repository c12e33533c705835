-- uses: silver_orders, silver_order_items
WITH baskets AS (
    SELECT DISTINCT i.order_id, i.product_id
    FROM silver_order_items i JOIN silver_orders o ON o.order_id = i.order_id
    WHERE i.is_deleted IS DISTINCT FROM 1 AND o.is_deleted IS DISTINCT FROM 1 AND i.product_id IS NOT NULL
)
SELECT a AS product_a, b AS product_b, together AS orders_together, x.n AS orders_a, y.n AS orders_b,
       together * (SELECT count(DISTINCT order_id) FROM baskets) / (x.n::DOUBLE * y.n) AS lift
FROM (SELECT l.product_id AS a, r.product_id AS b, count(*) AS together
      FROM baskets l JOIN baskets r ON l.order_id = r.order_id AND l.product_id < r.product_id GROUP BY 1, 2) p
JOIN (SELECT product_id, count(*) AS n FROM baskets GROUP BY 1) x ON x.product_id = a
JOIN (SELECT product_id, count(*) AS n FROM baskets GROUP BY 1) y ON y.product_id = b
