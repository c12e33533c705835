-- uses: silver_customers
-- Customer dimension: every current customer, deleted ones kept and flagged.
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
       loyalty_points, is_deleted
FROM silver_customers
