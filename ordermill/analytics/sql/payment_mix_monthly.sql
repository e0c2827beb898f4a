SELECT
    month,
    payment_type,
    count(*) AS payment_count,
    count(DISTINCT order_id) AS order_count,
    coalesce(sum(payment_value), 0) AS total_value,
    total_value / nullif(sum(total_value) OVER (PARTITION BY month), 0) AS value_share,
    avg(payment_installments) AS avg_installments
FROM stg_order_payments
JOIN timed_orders USING (order_id)
WHERE month IS NOT NULL
GROUP BY month, payment_type
