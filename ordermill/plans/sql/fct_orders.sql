-- DuckDB divides decimals as doubles, so the conversion is done in whole cents and millionths.
SELECT
    order_id,
    md5(coalesce(customer_unique_id, '_dbt_utils_surrogate_key_null_')) AS customer_key,
    order_status, purchased_at, order_date, state AS customer_state,
    delivery_days, delivery_vs_estimate_days, delivered_on_time,
    coalesce(item_count, 0) AS item_count, items_price, freight_value,
    total_payment_value, brl_per_usd,
    (
        sign(total_payment_value) * sign(brl_per_usd)
        * (((abs(total_payment_value) * 200000000)::HUGEINT
            // nullif((abs(brl_per_usd) * 1000000)::HUGEINT, 0) + 1) // 2)
    )::DECIMAL(24, 0) * 0.01 AS total_payment_value_usd,
    review_score
FROM timed_orders
LEFT JOIN stg_customers USING (customer_id)
LEFT JOIN agg_order_items USING (order_id)
LEFT JOIN agg_order_payments USING (order_id)
LEFT JOIN agg_order_reviews USING (order_id)
LEFT JOIN dim_fx_rates ON date_day = order_date
