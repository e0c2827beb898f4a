SELECT
    table_name,
    column_name,
    count(*) AS row_count,
    count(*) - count(value) AS missing,
    count(*) FILTER (NOT regexp_full_match(value, '[0-9a-f]{32}')) AS failures,
    if(failures = 0, 'pass', 'fail') AS status
FROM raw_cells
WHERE starts_with(table_name, 'raw_order')
    AND column_name IN ('order_id', 'customer_id', 'product_id', 'seller_id', 'review_id')
GROUP BY table_name, column_name
