WITH stages(month, stage, entered_at, left_at) AS (
    SELECT month, 'approval', purchased_at, approved_at FROM timed_orders
    UNION ALL
    SELECT month, 'handover', approved_at, delivered_to_carrier_at FROM timed_orders
    UNION ALL
    SELECT month, 'transit', delivered_to_carrier_at, delivered_to_customer_at FROM timed_orders
)
SELECT
    month, stage,
    count(*) AS order_count,
    count(*) FILTER (left_at < entered_at) AS out_of_sequence,
    avg(date_diff('microsecond', entered_at, left_at) / 86400e6) FILTER (left_at >= entered_at)
        AS avg_days
FROM stages
WHERE entered_at IS NOT NULL AND left_at IS NOT NULL
GROUP BY month, stage
