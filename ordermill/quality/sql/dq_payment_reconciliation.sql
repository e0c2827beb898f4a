WITH bills AS (
    SELECT order_id, coalesce(items_price, 0) + coalesce(freight_value, 0) AS billed
    FROM agg_order_items
),
receipts AS (SELECT order_id, coalesce(total_payment_value, 0) AS paid FROM agg_order_payments)
SELECT
    order_id,
    billed,
    paid,
    paid - billed AS difference,
    CASE
        WHEN stg_orders.order_id IS NULL THEN 'unknown_order'
        WHEN billed IS NULL THEN 'no_lines'
        WHEN paid IS NULL THEN 'no_payments'
        WHEN difference > 0 THEN 'overpaid'
        WHEN difference < 0 THEN 'underpaid'
    END AS issue
FROM stg_orders
FULL JOIN bills USING (order_id)
FULL JOIN receipts USING (order_id)
WHERE order_id IS NOT NULL AND issue IS NOT NULL
