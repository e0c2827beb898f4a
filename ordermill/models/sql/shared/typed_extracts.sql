SELECT
    order_id,
    nullif(order_status, '') AS order_status,
    try_cast(trim(order_purchase_timestamp) AS TIMESTAMP) AS purchased_at,
    extracted_at,
    received_at
FROM raw_order_extracts
