SELECT
    seller_id,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT order_id) FILTER (delivered_to_customer_at IS NOT NULL) AS delivered_orders,
    count(DISTINCT order_id) FILTER (delivered_on_time) AS on_time_orders,
    on_time_orders / nullif(delivered_orders, 0) AS on_time_rate
FROM stg_order_items
JOIN timed_orders USING (order_id)
WHERE seller_id IS NOT NULL
GROUP BY seller_id
