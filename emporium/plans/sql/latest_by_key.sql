-- Newest raw customer version per key: updated_at NULL last, then latest extract.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, extracted_at DESC,
        customer_unique_id ASC NULLS FIRST, customer_zip_code_prefix ASC NULLS FIRST, customer_city ASC NULLS FIRST,
        customer_state ASC NULLS FIRST, loyalty_points ASC NULLS FIRST, created_at ASC NULLS FIRST,
        updated_at ASC NULLS FIRST, is_deleted ASC NULLS FIRST, extracted_at ASC NULLS FIRST) AS rn
    FROM shop_customers
) WHERE rn = 1
