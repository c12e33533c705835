-- Distinct geolocation points; when spellings of one key differ, the smallest city, then state.
WITH cleaned AS (
    SELECT DISTINCT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng,
           array_to_string(list_transform(string_split(lower(trim(geolocation_city, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS geolocation_city,
           upper(trim(geolocation_state, ' ')) AS geolocation_state
    FROM geo_points
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY geolocation_zip_code_prefix, geolocation_lat, geolocation_lng
                                 ORDER BY geolocation_city ASC NULLS LAST, geolocation_state ASC NULLS LAST) AS rn
    FROM cleaned
)
SELECT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city, geolocation_state
FROM ranked WHERE rn = 1
