SELECT
    stg_order_items.*,
    coalesce(category_name_english, product_category_name, 'unknown') AS product_category,
    price + freight_value AS gross_item_value
FROM stg_order_items
LEFT JOIN stg_products USING (product_id)
LEFT JOIN stg_category_translation USING (product_category_name)
