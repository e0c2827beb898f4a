SELECT
    nullif(geolocation_zip_code_prefix, '') AS zip_code_prefix,
    try_cast(geolocation_lat AS DECIMAL(38, 18)) AS latitude,
    try_cast(geolocation_lng AS DECIMAL(38, 18)) AS longitude,
    nullif(geolocation_city, '') AS city,
    nullif(geolocation_state, '') AS state
FROM raw_geolocation
