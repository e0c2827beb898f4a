WITH correct AS (SELECT * EXCLUDE (run) FROM lines_seen_by_run WHERE run = 4),
differences AS (
    (FROM correct EXCEPT ALL FROM fct_order_items_incremental)
    UNION ALL
    (FROM fct_order_items_incremental EXCEPT ALL FROM correct)
),
states AS (
    SELECT order_date, gross_item_value, false AS repaired FROM fct_order_items_incremental
    UNION ALL SELECT order_date, gross_item_value, true FROM correct
)
SELECT
    order_date,
    count(*) FILTER (NOT repaired) AS lines_before,
    count(*) FILTER (repaired) AS lines_after,
    sum(gross_item_value) FILTER (NOT repaired) AS revenue_before,
    sum(gross_item_value) FILTER (repaired) AS revenue_after
FROM states
SEMI JOIN differences ON states.order_date IS NOT DISTINCT FROM differences.order_date
GROUP BY order_date
