WITH offending(table_name, column_name, bad_value) AS (
    SELECT 'raw_orders', 'order_status', order_status
    FROM stg_orders WHERE (order_status IN (FROM allowed_statuses)) IS NOT TRUE
    UNION ALL
    SELECT 'raw_order_extracts', 'order_status', order_status
    FROM typed_extracts WHERE (order_status IN (FROM allowed_statuses)) IS NOT TRUE
    UNION ALL
    SELECT 'raw_order_payments', 'payment_type', payment_type
    FROM stg_order_payments WHERE (payment_type IN (FROM allowed_payment_types)) IS NOT TRUE
    UNION ALL
    SELECT 'raw_order_reviews', 'review_score', review_score::VARCHAR
    FROM stg_order_reviews WHERE review_score NOT BETWEEN 1 AND 5
)
SELECT *, count(*) AS row_count
FROM offending
GROUP BY ALL
