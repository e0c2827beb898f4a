SELECT order_id, count(*) AS payment_count, sum(payment_value) AS total_payment_value
FROM stg_order_payments
GROUP BY ALL
