SELECT
    zip_code_prefix,
    max(state) AS state,
    max(city) AS city,
    avg(latitude::DOUBLE) AS latitude,
    avg(longitude::DOUBLE) AS longitude
FROM stg_geolocation
GROUP BY ALL
