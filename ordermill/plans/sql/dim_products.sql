SELECT
    product_id,
    md5(coalesce(product_id, '_dbt_utils_surrogate_key_null_')) AS product_key,
    coalesce(category_name_english, product_category_name, 'unknown') AS product_category,
    COLUMNS('_(g|cm)$'),
    product_photos_qty
FROM stg_products
LEFT JOIN stg_category_translation USING (product_category_name)
