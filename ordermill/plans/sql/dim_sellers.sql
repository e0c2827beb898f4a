SELECT
    seller_id,
    md5(coalesce(seller_id, '_dbt_utils_surrogate_key_null_')) AS seller_key,
    state AS seller_state,
    city AS seller_city,
    zip_code_prefix
FROM stg_sellers
