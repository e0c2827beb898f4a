SELECT
    'fct_orders' AS model,
    count(*) AS row_count,
    count(DISTINCT order_id) AS distinct_keys,
    sum(total_payment_value) AS control_total
FROM fct_orders
UNION ALL
SELECT 'fct_order_items', count(*), count(DISTINCT order_item_id), sum(gross_item_value)
FROM fct_order_items_full
UNION ALL
SELECT 'fct_payments', count(*), count(DISTINCT payment_id), sum(payment_value) FROM fct_payments
UNION ALL SELECT 'dim_customers', count(*), count(DISTINCT customer_key), NULL FROM dim_customers
UNION ALL SELECT 'dim_products', count(*), count(DISTINCT product_key), NULL FROM dim_products
UNION ALL SELECT 'dim_sellers', count(*), count(DISTINCT seller_key), NULL FROM dim_sellers
UNION ALL SELECT 'dim_geography', count(*), count(DISTINCT zip_code_prefix), NULL FROM dim_geography
UNION ALL SELECT 'dim_dates', count(*), count(DISTINCT date_day), NULL FROM calendar_days
UNION ALL SELECT 'dim_fx_rates', count(*), count(DISTINCT date_day), NULL FROM dim_fx_rates
