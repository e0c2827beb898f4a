SELECT
    *,
    purchased_at::DATE AS order_date,
    date_trunc('month', purchased_at)::DATE AS month,
    date_diff('microsecond', purchased_at, delivered_to_customer_at) / 86400e6 AS delivery_days,
    date_diff('microsecond', estimated_delivery_at, delivered_to_customer_at) / 86400e6
        AS delivery_vs_estimate_days,
    if(delivered_to_customer_at IS NULL, NULL, coalesce(delivery_vs_estimate_days <= 0, false))
        AS delivered_on_time
FROM stg_orders
