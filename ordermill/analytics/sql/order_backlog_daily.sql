WITH grid AS (
    SELECT
        date_day,
        unnest(['created', 'approved', 'processing', 'invoiced', 'shipped']) AS order_status
    FROM calendar_days
)
SELECT date_day, grid.order_status, count(order_id) AS open_orders
FROM grid
LEFT JOIN status_versions
    ON grid.order_status = status_versions.order_status
    AND valid_from < date_day + 1
    AND coalesce(valid_to, TIMESTAMP 'infinity') >= date_day + 1
GROUP BY ALL
