WITH measured(measure, record_id, value, low, high) AS (
    SELECT 'delivery_days', order_id, delivery_days, 0, 365 FROM timed_orders
    UNION ALL SELECT 'price', order_id, price, 0, 100000 FROM stg_order_items
    UNION ALL SELECT 'freight_value', order_id, freight_value, 0, 10000 FROM stg_order_items
    UNION ALL SELECT 'payment_value', order_id, payment_value, 0, 100000 FROM stg_order_payments
    UNION ALL SELECT 'review_score', order_id, review_score, 1, 5 FROM stg_order_reviews
    UNION ALL
    SELECT 'brl_per_usd', rate_date, try_cast(rate AS DECIMAL(12, 6)), 1, 10 FROM raw_fx_rates
)
SELECT measure, record_id, value, if(value < low, 'below', 'above') AS side
FROM measured
WHERE value NOT BETWEEN low AND high
