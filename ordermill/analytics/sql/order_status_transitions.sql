SELECT
    earlier.order_status AS from_status,
    later.order_status AS to_status,
    count(*) AS transitions,
    count(DISTINCT earlier.order_id) AS order_count,
    avg(date_diff('microsecond', earlier.valid_from, later.valid_from)) / 86400e6 AS avg_days,
    max(date_diff('microsecond', earlier.valid_from, later.valid_from)) / 86400e6 AS max_days
FROM status_versions AS earlier
JOIN status_versions AS later
    ON earlier.order_id = later.order_id AND earlier.valid_to = later.valid_from
GROUP BY ALL
