SELECT
    order_id,
    live.order_status,
    latest.order_status AS snapshot_status,
    valid_from AS snapshot_since,
    CASE WHEN live.order_id IS NULL THEN 'unknown_order'
        WHEN valid_from IS NULL THEN 'never_extracted'
        WHEN live.order_status IS DISTINCT FROM latest.order_status THEN 'status_differs'
    END AS issue
FROM stg_orders AS live
FULL JOIN (FROM status_versions WHERE valid_to IS NULL) AS latest USING (order_id)
WHERE issue IS NOT NULL
