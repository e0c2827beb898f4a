SELECT table_name, column_name, value AS raw_value, count(*) AS row_count
FROM raw_cells
WHERE value IS NOT NULL AND CASE
    WHEN column_name = 'rate_date' THEN try_cast(value AS DATE) IS NULL
    WHEN column_name = 'rate' THEN try_cast(value AS DECIMAL(12, 6)) IS NULL
    WHEN column_name IN ('price', 'freight_value', 'payment_value')
        THEN try_cast(value AS DECIMAL(12, 2)) IS NULL
    WHEN column_name IN (
        'order_item_id', 'payment_sequential', 'payment_installments', 'review_score',
        'product_photos_qty'
    ) THEN try_cast(regexp_extract(value, '^ *[+-]?\d+ *$') AS INTEGER) IS NULL
    WHEN regexp_matches(column_name, '_(lat|lng|g|cm)$')
        THEN try_cast(value AS DECIMAL(38, 18)) IS NULL
    WHEN regexp_matches(column_name, '_(date|timestamp|at)$')
        THEN try_cast(trim(value) AS TIMESTAMP) IS NULL
END
GROUP BY ALL
