SELECT
    order_id, customer_id, customer_unique_id, state AS customer_state, city AS customer_city,
    timed_orders.* EXCLUDE (order_id, customer_id, delivered_to_carrier_at, order_date, month)
FROM timed_orders
LEFT JOIN stg_customers USING (customer_id)
