-- Current customers: newest version per customer_id (updated_at NULL lowest, then latest extract), cleaned.
WITH cleaned AS (
    SELECT trim(customer_id, ' ') AS customer_id,
           trim(customer_unique_id, ' ') AS customer_unique_id,
           customer_zip_code_prefix,
           array_to_string(list_transform(string_split(lower(trim(customer_city, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS customer_city,
           upper(trim(customer_state, ' ')) AS customer_state,
           coalesce(loyalty_points, 0) AS loyalty_points,
           created_at, updated_at, is_deleted, extracted_at
    FROM shop_customers
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, extracted_at DESC,
                                 customer_unique_id ASC NULLS FIRST, customer_zip_code_prefix ASC NULLS FIRST, customer_city ASC NULLS FIRST, customer_state ASC NULLS FIRST, loyalty_points ASC NULLS FIRST, created_at ASC NULLS FIRST, updated_at ASC NULLS FIRST, is_deleted ASC NULLS FIRST, extracted_at ASC NULLS FIRST) AS rn
    FROM cleaned
)
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
       loyalty_points, created_at, updated_at, is_deleted
FROM ranked WHERE rn = 1
