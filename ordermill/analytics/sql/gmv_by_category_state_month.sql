SELECT
    month,
    state AS customer_state,
    product_category,
    count(*) AS line_count,
    sum(gross_item_value) AS gmv_brl,
    sum(gross_item_value / nullif(brl_per_usd, 0)) AS gmv_usd
FROM valued_lines
JOIN timed_orders USING (order_id)
LEFT JOIN stg_customers USING (customer_id)
LEFT JOIN dim_fx_rates ON date_day = order_date
GROUP BY ALL
