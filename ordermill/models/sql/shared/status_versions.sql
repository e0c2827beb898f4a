WITH runs AS (
    SELECT DISTINCT ON (order_id, extracted_at) *
    FROM typed_extracts
    ORDER BY order_status DESC NULLS LAST, purchased_at DESC NULLS LAST
),
changes AS (
    SELECT *
    FROM runs
    WINDOW history AS (PARTITION BY order_id ORDER BY extracted_at)
    QUALIFY row_number() OVER history = 1
        OR order_status IS DISTINCT FROM lag(order_status) OVER history
)
SELECT
    order_id,
    extracted_at AS valid_from,
    lead(extracted_at) OVER (PARTITION BY order_id ORDER BY extracted_at) AS valid_to,
    order_status,
    purchased_at
FROM changes
