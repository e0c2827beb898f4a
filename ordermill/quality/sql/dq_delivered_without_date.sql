SELECT order_id, count(*) OVER () AS failures, if(failures > 20, 'fail', 'warn') AS status
FROM stg_orders
WHERE order_status = 'delivered' AND delivered_to_customer_at IS NULL
