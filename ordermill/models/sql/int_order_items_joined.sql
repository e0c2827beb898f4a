SELECT
    order_id, order_item_number, product_id, seller_id, product_category,
    price, freight_value, gross_item_value, purchased_at, order_date
FROM valued_lines
LEFT JOIN timed_orders USING (order_id)
