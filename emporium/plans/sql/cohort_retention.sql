-- uses: silver_orders, silver_customers
WITH months AS (
    SELECT DISTINCT c.customer_unique_id AS person, date_trunc('month', o.order_purchase_timestamp)::DATE AS month
    FROM silver_orders o JOIN silver_customers c ON c.customer_id = o.customer_id
    WHERE o.is_deleted IS DISTINCT FROM 1 AND c.customer_unique_id IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL
), people AS (
    SELECT person, min(month) AS cohort_month FROM months GROUP BY person
), sizes AS (
    SELECT cohort_month, count(*) AS cohort_size FROM people GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since, cohort_size, count(*) AS active_customers, count(*) / cohort_size AS retention
FROM months JOIN people USING (person) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month, cohort_size
