SELECT raw_orders.*, date_day AS load_date, coalesce(item_count, 0) AS line_count, items_price
FROM raw_orders
JOIN calendar_days ON left(order_purchase_timestamp, 10) = date_day::VARCHAR
LEFT JOIN agg_order_items USING (order_id)
