WITH records AS (
    SELECT 'stg_orders' AS model, to_json(t) AS record
    FROM stg_orders AS t(
        order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
        order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
    )
    UNION ALL
    SELECT 'stg_order_items', to_json(t)
    FROM stg_order_items AS t(order_id, order_item_id, product_id, seller_id, shipping_limit_date)
    UNION ALL
    SELECT 'stg_order_payments', to_json(t) FROM stg_order_payments AS t
    UNION ALL
    SELECT 'stg_order_reviews', to_json(t)
    FROM stg_order_reviews AS t(
        review_id, order_id, review_score, review_comment_title, review_comment_message,
        review_creation_date, review_answer_timestamp
    )
    UNION ALL
    SELECT 'stg_customers', to_json(t)
    FROM stg_customers AS t(
        customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
    )
    UNION ALL
    SELECT 'stg_products', to_json(t) FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_products) AS t
    UNION ALL
    SELECT 'stg_sellers', to_json(t)
    FROM stg_sellers AS t(seller_id, seller_zip_code_prefix, seller_city, seller_state)
    UNION ALL
    SELECT 'stg_geolocation', to_json(t)
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_geolocation) AS t(
        geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city,
        geolocation_state
    )
    UNION ALL
    SELECT 'stg_category_translation', to_json(t)
    FROM stg_category_translation AS t(product_category_name, product_category_name_english)
    UNION ALL
    SELECT 'stg_fx_rates', to_json(t)
    FROM stg_fx_rates AS t(rate_date, base_currency, quote_currency, rate)
),
cells AS (SELECT model, unnest(json_keys(record)) AS source_column, record FROM records)
SELECT
    model,
    source_column,
    count(*) AS row_count,
    count(*) - count(record ->> source_column) AS null_count,
    count(DISTINCT record ->> source_column) AS distinct_count
FROM cells
GROUP BY ALL
