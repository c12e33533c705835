-- Coordinates outside [-90, 90] and [-180, 180]; NaN fails.
SELECT * FROM (
    SELECT count(*) FILTER (WHERE isnan(geolocation_lat) OR geolocation_lat < -90 OR geolocation_lat > 90) AS geolocation_lat,
           count(*) FILTER (WHERE isnan(geolocation_lng) OR geolocation_lng < -180 OR geolocation_lng > 180) AS geolocation_lng
    FROM geo_points
) UNPIVOT (violations FOR column_name IN (geolocation_lat, geolocation_lng))
