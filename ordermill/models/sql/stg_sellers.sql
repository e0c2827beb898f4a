SELECT
    nullif(seller_id, '') AS seller_id,
    nullif(seller_zip_code_prefix, '') AS zip_code_prefix,
    nullif(seller_city, '') AS city,
    nullif(seller_state, '') AS state
FROM raw_sellers
