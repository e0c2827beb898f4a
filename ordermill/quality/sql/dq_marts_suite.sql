WITH checked(model, column_name, is_key, items) AS (
    VALUES
        ('dim_customers', 'customer_key', true, array(SELECT customer_key FROM dim_customers)),
        ('dim_customers', 'customer_unique_id', true,
            array(SELECT customer_unique_id FROM dim_customers)),
        ('dim_products', 'product_key', true, array(SELECT product_key FROM dim_products)),
        ('dim_products', 'product_id', true, array(SELECT product_id FROM dim_products)),
        ('dim_sellers', 'seller_key', true, array(SELECT seller_key FROM dim_sellers)),
        ('dim_sellers', 'seller_id', true, array(SELECT seller_id FROM dim_sellers)),
        ('dim_geography', 'zip_code_prefix', true,
            array(SELECT zip_code_prefix FROM dim_geography)),
        ('dim_dates', 'date_day', true, array(SELECT date_day::VARCHAR FROM calendar_days)),
        ('dim_fx_rates', 'date_day', true, array(SELECT date_day::VARCHAR FROM dim_fx_rates)),
        ('fct_orders', 'order_id', true, array(SELECT order_id FROM fct_orders)),
        ('fct_order_items', 'order_item_id', true,
            array(SELECT order_item_id FROM fct_order_items_full)),
        ('fct_payments', 'payment_id', true, array(SELECT payment_id FROM fct_payments)),
        ('dim_fx_rates', 'brl_per_usd', false,
            array(SELECT brl_per_usd::VARCHAR FROM dim_fx_rates)),
        ('fct_order_items', 'product_id', false, array(SELECT product_id FROM fct_order_items_full))
),
results(model, column_name, check_name, failures) AS (
    SELECT model, column_name, 'not_null', len(items) - list_count(items) FROM checked
    UNION ALL
    SELECT model, column_name, 'unique',
        coalesce(len([n FOR n IN map_values(list_histogram(items)) IF n > 1]), 0)
    FROM checked
    WHERE is_key
    UNION ALL
    SELECT 'dim_customers', 'customer_unique_id', 'unique_proportion',
        if(count(DISTINCT customer_unique_id) < count(customer_unique_id), 1, 0)
    FROM dim_customers
    UNION ALL
    SELECT 'fct_orders', '*', 'row_count', if(count(*) = 0, 1, 0) FROM fct_orders
    UNION ALL
    SELECT 'fct_orders', 'customer_key', 'relationships', count(*)
    FROM fct_orders ANTI JOIN dim_customers USING (customer_key)
    UNION ALL
    SELECT 'fct_orders', 'order_status', 'in_set', count(*)
    FROM fct_orders WHERE (order_status IN (FROM allowed_statuses)) IS NOT TRUE
    UNION ALL
    SELECT 'fct_orders', 'delivery_days', 'between', count(*)
    FROM fct_orders WHERE delivery_days NOT BETWEEN 0 AND 365
    UNION ALL
    SELECT 'fct_orders', 'review_score', 'between', count(*)
    FROM fct_orders WHERE review_score NOT BETWEEN 1 AND 5
    UNION ALL
    SELECT 'fct_orders', 'review_score', 'accepted_values', count(DISTINCT review_score)
    FROM fct_orders WHERE review_score NOT BETWEEN 1 AND 5
    UNION ALL
    SELECT 'fct_orders', 'review_score', 'mean', if(avg(review_score) NOT BETWEEN 3.5 AND 4.5, 1, 0)
    FROM fct_orders
    UNION ALL
    SELECT 'fct_order_items', 'price', 'between', count(*)
    FROM fct_order_items_full WHERE price NOT BETWEEN 0 AND 100000
    UNION ALL
    SELECT 'fct_order_items', 'freight_value', 'between', count(*)
    FROM fct_order_items_full WHERE freight_value NOT BETWEEN 0 AND 10000
    UNION ALL
    SELECT 'fct_payments', 'payment_type', 'in_set', count(*)
    FROM fct_payments WHERE (payment_type IN (FROM allowed_payment_types)) IS NOT TRUE
    UNION ALL
    SELECT 'fct_payments', 'payment_value', 'between', count(*)
    FROM fct_payments WHERE payment_value NOT BETWEEN 0 AND 100000
)
SELECT *, if(failures = 0, 'pass', 'fail') AS status
FROM results
