SELECT
    nullif(product_category_name, '') AS product_category_name,
    nullif(product_category_name_english, '') AS category_name_english
FROM raw_category_translation
