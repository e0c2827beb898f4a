SELECT
    nullif(customer_id, '') AS customer_id,
    nullif(customer_unique_id, '') AS customer_unique_id,
    nullif(customer_zip_code_prefix, '') AS zip_code_prefix,
    nullif(customer_city, '') AS city,
    nullif(customer_state, '') AS state
FROM raw_customers
