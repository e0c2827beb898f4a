WITH orphans(table_name, column_name, orphan_value) AS (
    SELECT 'raw_orders', 'customer_id', customer_id
    FROM stg_orders ANTI JOIN stg_customers USING (customer_id)
    UNION ALL
    SELECT 'raw_order_items', 'order_id', order_id
    FROM stg_order_items ANTI JOIN stg_orders USING (order_id)
    UNION ALL
    SELECT 'raw_order_payments', 'order_id', order_id
    FROM stg_order_payments ANTI JOIN stg_orders USING (order_id)
    UNION ALL
    SELECT 'raw_order_reviews', 'order_id', order_id
    FROM stg_order_reviews ANTI JOIN stg_orders USING (order_id)
    UNION ALL
    SELECT 'raw_order_items', 'product_id', product_id
    FROM stg_order_items ANTI JOIN stg_products USING (product_id)
    UNION ALL
    SELECT 'raw_order_items', 'seller_id', seller_id
    FROM stg_order_items ANTI JOIN stg_sellers USING (seller_id)
    UNION ALL
    SELECT 'raw_products', 'product_category_name', product_category_name
    FROM stg_products ANTI JOIN stg_category_translation USING (product_category_name)
    UNION ALL
    SELECT 'raw_customers', 'customer_zip_code_prefix', zip_code_prefix
    FROM stg_customers ANTI JOIN stg_geolocation USING (zip_code_prefix)
    UNION ALL
    SELECT 'raw_sellers', 'seller_zip_code_prefix', zip_code_prefix
    FROM stg_sellers ANTI JOIN stg_geolocation USING (zip_code_prefix)
)
SELECT *, count(*) AS row_count
FROM orphans
WHERE orphan_value IS NOT NULL
GROUP BY ALL
