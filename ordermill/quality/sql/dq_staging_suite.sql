WITH checked(model, column_name, is_key, items) AS (
    VALUES
        ('stg_orders', 'order_id', true, array(SELECT order_id FROM stg_orders)),
        ('stg_customers', 'customer_id', true, array(SELECT customer_id FROM stg_customers)),
        ('stg_products', 'product_id', true, array(SELECT product_id FROM stg_products)),
        ('stg_sellers', 'seller_id', true, array(SELECT seller_id FROM stg_sellers)),
        ('stg_category_translation', 'product_category_name', true,
            array(SELECT product_category_name FROM stg_category_translation)),
        ('stg_fx_rates', 'rate_date', true, array(SELECT rate_date::VARCHAR FROM stg_fx_rates)),
        ('stg_orders', 'customer_id', false, array(SELECT customer_id FROM stg_orders)),
        ('stg_customers', 'customer_unique_id', false,
            array(SELECT customer_unique_id FROM stg_customers)),
        ('stg_order_items', 'order_id', false, array(SELECT order_id FROM stg_order_items)),
        ('stg_order_items', 'price', false, array(SELECT price::VARCHAR FROM stg_order_items)),
        ('stg_order_payments', 'order_id', false, array(SELECT order_id FROM stg_order_payments)),
        ('stg_order_payments', 'payment_value', false,
            array(SELECT payment_value::VARCHAR FROM stg_order_payments)),
        ('stg_order_reviews', 'review_id', false, array(SELECT review_id FROM stg_order_reviews)),
        ('stg_fx_rates', 'brl_per_usd', false, array(SELECT brl_per_usd::VARCHAR FROM stg_fx_rates))
),
results(model, column_name, check_name, failures) AS (
    SELECT model, column_name, 'not_null', len(items) - list_count(items) FROM checked
    UNION ALL
    SELECT model, column_name, 'unique',
        coalesce(len([n FOR n IN map_values(list_histogram(items)) IF n > 1]), 0)
    FROM checked
    WHERE is_key
    UNION ALL
    SELECT 'stg_orders', 'order_status', 'accepted_values', count(DISTINCT order_status)
    FROM stg_orders
    WHERE order_status NOT IN (FROM allowed_statuses)
    UNION ALL
    SELECT 'stg_order_reviews', 'review_score', 'accepted_values', count(DISTINCT review_score)
    FROM stg_order_reviews
    WHERE review_score NOT BETWEEN 1 AND 5
    UNION ALL
    SELECT 'stg_orders', 'order_id', 'regex', count(*)
    FROM stg_orders
    WHERE NOT regexp_full_match(order_id, '[0-9a-f]{32}')
    UNION ALL
    SELECT 'stg_fx_rates', 'brl_per_usd', 'between', count(*)
    FROM stg_fx_rates
    WHERE brl_per_usd NOT BETWEEN 1 AND 10
    UNION ALL
    SELECT 'stg_orders', 'delivered_to_customer_at', 'delivered_has_date', count(*)
    FROM dq_delivered_without_date
)
SELECT
    *,
    CASE
        WHEN failures = 0 THEN 'pass'
        WHEN check_name = 'delivered_has_date' AND failures <= 20 THEN 'warn'
        ELSE 'fail'
    END AS status
FROM results
