SELECT month, sum(payment_value) AS gmv
FROM timed_orders
LEFT JOIN stg_order_payments USING (order_id)
GROUP BY month
