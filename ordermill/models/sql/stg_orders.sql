SELECT
    nullif(order_id, '') AS order_id,
    nullif(customer_id, '') AS customer_id,
    nullif(order_status, '') AS order_status,
    try_cast(trim(order_purchase_timestamp) AS TIMESTAMP) AS purchased_at,
    try_cast(trim(order_approved_at) AS TIMESTAMP) AS approved_at,
    try_cast(trim(order_delivered_carrier_date) AS TIMESTAMP) AS delivered_to_carrier_at,
    try_cast(trim(order_delivered_customer_date) AS TIMESTAMP) AS delivered_to_customer_at,
    try_cast(trim(order_estimated_delivery_date) AS TIMESTAMP) AS estimated_delivery_at
FROM raw_orders
