SELECT
    customer_unique_id,
    md5(coalesce(customer_unique_id, '_dbt_utils_surrogate_key_null_')) AS customer_key,
    count(DISTINCT customer_id) AS order_account_count,
    max(state) AS customer_state,
    max(city) AS customer_city
FROM stg_customers
GROUP BY ALL
