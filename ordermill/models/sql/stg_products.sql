SELECT
    nullif(product_id, '') AS product_id,
    nullif(product_category_name, '') AS product_category_name,
    try_cast(regexp_extract(product_photos_qty, '^ *[+-]?\d+ *$') AS INTEGER) AS product_photos_qty,
    try_cast(COLUMNS('_(g|cm)$') AS DECIMAL(38, 18))
FROM raw_products
