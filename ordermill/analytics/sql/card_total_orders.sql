SELECT count(*) AS orders
FROM raw_orders
