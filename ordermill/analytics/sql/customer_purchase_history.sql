SELECT
    order_id,
    customer_unique_id,
    purchased_at,
    row_number() OVER person AS purchase_number,
    date_diff('microsecond', lag(purchased_at) OVER person, purchased_at) / 86400e6
        AS days_since_previous,
    coalesce(total_payment_value, 0) AS paid,
    sum(paid) OVER person AS paid_to_date
FROM int_orders_enriched
LEFT JOIN agg_order_payments USING (order_id)
WHERE purchased_at IS NOT NULL AND customer_unique_id IS NOT NULL
WINDOW person AS (PARTITION BY customer_unique_id ORDER BY purchased_at, order_id)
