-- Current sellers: newest version per seller_id, city title case, state upper case.
WITH cleaned AS (
    SELECT trim(seller_id, ' ') AS seller_id, seller_zip_code_prefix,
           array_to_string(list_transform(string_split(lower(trim(seller_city, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS seller_city,
           upper(trim(seller_state, ' ')) AS seller_state,
           created_at, updated_at, is_deleted, extracted_at
    FROM shop_sellers
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY seller_id ORDER BY updated_at DESC NULLS LAST, extracted_at DESC,
                                 seller_zip_code_prefix ASC NULLS FIRST, seller_city ASC NULLS FIRST, seller_state ASC NULLS FIRST, created_at ASC NULLS FIRST, updated_at ASC NULLS FIRST, is_deleted ASC NULLS FIRST, extracted_at ASC NULLS FIRST) AS rn
    FROM cleaned
)
SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state, created_at, updated_at, is_deleted
FROM ranked WHERE rn = 1
