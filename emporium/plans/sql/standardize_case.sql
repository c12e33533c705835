-- Customer cities in title case and states upper-cased, after trimming spaces.
SELECT trim(customer_id, ' ') AS customer_id,
       array_to_string(list_transform(string_split(lower(trim(customer_city, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS customer_city,
       upper(trim(customer_state, ' ')) AS customer_state, extracted_at
FROM shop_customers
