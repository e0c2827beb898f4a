SELECT round(sum(payment_value)) AS gmv
FROM stg_order_payments
SEMI JOIN stg_orders USING (order_id)
