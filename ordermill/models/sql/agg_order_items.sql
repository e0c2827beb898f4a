SELECT
    order_id, count(*) AS item_count, sum(price) AS items_price, sum(freight_value) AS freight_value
FROM stg_order_items
GROUP BY ALL
