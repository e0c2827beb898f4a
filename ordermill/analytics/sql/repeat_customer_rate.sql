SELECT
    count(*) AS customers,
    count(*) FILTER (order_account_count > 1) AS repeat_customers,
    repeat_customers / nullif(customers, 0) AS repeat_rate
FROM dim_customers
