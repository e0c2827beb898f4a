-- One row for each value of the raw tables, with null for empty text.
WITH records AS (
    SELECT 'raw_orders' AS table_name, to_json(t) AS record FROM raw_orders AS t
    UNION ALL SELECT 'raw_order_items', to_json(t) FROM raw_order_items AS t
    UNION ALL SELECT 'raw_order_payments', to_json(t) FROM raw_order_payments AS t
    UNION ALL SELECT 'raw_order_reviews', to_json(t) FROM raw_order_reviews AS t
    UNION ALL SELECT 'raw_customers', to_json(t) FROM raw_customers AS t
    UNION ALL SELECT 'raw_products', to_json(t) FROM raw_products AS t
    UNION ALL SELECT 'raw_sellers', to_json(t) FROM raw_sellers AS t
    UNION ALL SELECT 'raw_geolocation', to_json(t) FROM raw_geolocation AS t
    UNION ALL SELECT 'raw_category_translation', to_json(t) FROM raw_category_translation AS t
    UNION ALL SELECT 'raw_fx_rates', to_json(t) FROM raw_fx_rates AS t
)
SELECT table_name, column_name, nullif(record ->> column_name, '') AS value
FROM (SELECT *, unnest(json_keys(record)) AS column_name FROM records)
