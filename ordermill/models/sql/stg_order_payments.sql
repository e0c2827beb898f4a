SELECT
    nullif(order_id, '') AS order_id,
    try_cast(regexp_extract(payment_sequential, '^ *[+-]?\d+ *$') AS INTEGER) AS payment_sequential,
    nullif(payment_type, '') AS payment_type,
    try_cast(regexp_extract(payment_installments, '^ *[+-]?\d+ *$') AS INTEGER)
        AS payment_installments,
    try_cast(payment_value AS DECIMAL(12, 2)) AS payment_value
FROM raw_order_payments
