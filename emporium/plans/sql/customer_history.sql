-- Periods in which a customer's cleaned data stayed the same.
WITH cleaned AS (
    SELECT trim(customer_id, ' ') AS customer_id,
           trim(customer_unique_id, ' ') AS customer_unique_id,
           customer_zip_code_prefix,
           array_to_string(list_transform(string_split(lower(trim(customer_city, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS customer_city,
           upper(trim(customer_state, ' ')) AS customer_state,
           coalesce(loyalty_points, 0) AS loyalty_points,
           CASE WHEN is_deleted = 1 THEN 1 ELSE 0 END::BIGINT AS is_deleted,
           updated_at, extracted_at
    FROM shop_customers
), versions AS (
    SELECT * FROM cleaned
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, updated_at
        ORDER BY extracted_at DESC, customer_unique_id NULLS FIRST, customer_zip_code_prefix NULLS FIRST, customer_city NULLS FIRST,
                 customer_state NULLS FIRST, loyalty_points NULLS FIRST, is_deleted NULLS FIRST
    ) = 1
), compared AS (
    SELECT *, row(customer_unique_id, customer_zip_code_prefix, customer_city, customer_state, loyalty_points, is_deleted) AS state,
           lag(row(customer_unique_id, customer_zip_code_prefix, customer_city, customer_state, loyalty_points, is_deleted)) OVER w AS before,
           row_number() OVER w AS place
    FROM versions WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at NULLS FIRST)
), periods AS (
    SELECT * FROM compared WHERE place = 1 OR state IS DISTINCT FROM before
)
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state, loyalty_points, is_deleted,
       updated_at AS valid_from, lead(updated_at) OVER w AS valid_to, lead(place) OVER w IS NULL AS is_current
FROM periods WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at NULLS FIRST)
