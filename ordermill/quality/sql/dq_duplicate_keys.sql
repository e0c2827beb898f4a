WITH keyed(table_name, key_id, key_number, content) AS (
    SELECT 'raw_orders', order_id, NULL, [*COLUMNS(*)] FROM raw_orders
    UNION ALL SELECT 'raw_customers', customer_id, NULL, [*COLUMNS(*)] FROM raw_customers
    UNION ALL SELECT 'raw_products', product_id, NULL, [*COLUMNS(*)] FROM raw_products
    UNION ALL SELECT 'raw_sellers', seller_id, NULL, [*COLUMNS(*)] FROM raw_sellers
    UNION ALL SELECT 'raw_order_reviews', review_id, NULL, [*COLUMNS(*)] FROM raw_order_reviews
    UNION ALL SELECT 'raw_order_items', order_id, order_item_id, [*COLUMNS(*)] FROM raw_order_items
    UNION ALL
    SELECT 'raw_order_payments', order_id, payment_sequential, [*COLUMNS(*)] FROM raw_order_payments
),
typed AS (
    SELECT * REPLACE (
        try_cast(regexp_extract(key_number, '^ *[+-]?\d+ *$') AS INTEGER) AS key_number,
        [coalesce(value, '') FOR value IN content] AS content
    )
    FROM keyed
)
SELECT
    table_name, key_id, key_number, count(*) AS row_count, count(DISTINCT content) AS distinct_rows
FROM typed
WHERE key_id <> ''
    AND (key_number IS NOT NULL OR table_name NOT IN ('raw_order_items', 'raw_order_payments'))
GROUP BY ALL
HAVING count(*) > 1
