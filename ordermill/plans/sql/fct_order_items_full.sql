SELECT
    md5(
        coalesce(order_id, '_dbt_utils_surrogate_key_null_')
        || '-' || coalesce(order_item_number::VARCHAR, '_dbt_utils_surrogate_key_null_')
    ) AS order_item_id,
    * EXCLUDE (purchased_at)
FROM int_order_items_joined
