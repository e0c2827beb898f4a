SELECT
    md5(
        coalesce(order_id, '_dbt_utils_surrogate_key_null_')
        || '-' || coalesce(payment_sequential::VARCHAR, '_dbt_utils_surrogate_key_null_')
    ) AS payment_id,
    *
FROM stg_order_payments
