SELECT
    customer_state,
    count(*) AS delivered_orders,
    avg(delivery_days) AS avg_delivery_days,
    avg(delivery_vs_estimate_days) AS avg_vs_estimate_days,
    avg(delivered_on_time::INTEGER) AS on_time_rate
FROM int_orders_enriched
WHERE delivered_to_customer_at IS NOT NULL
GROUP BY customer_state
