SELECT
    nullif(order_id, '') AS order_id,
    try_cast(regexp_extract(order_item_id, '^ *[+-]?\d+ *$') AS INTEGER) AS order_item_number,
    nullif(product_id, '') AS product_id,
    nullif(seller_id, '') AS seller_id,
    try_cast(trim(shipping_limit_date) AS TIMESTAMP) AS shipping_limit_at,
    try_cast(price AS DECIMAL(12, 2)) AS price,
    try_cast(freight_value AS DECIMAL(12, 2)) AS freight_value
FROM raw_order_items
