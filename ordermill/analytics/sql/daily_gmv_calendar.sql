WITH days AS (
    SELECT date_day, count(order_date) AS order_count, coalesce(sum(total_payment_value), 0) AS gmv
    FROM calendar_days
    LEFT JOIN timed_orders ON order_date = date_day
    LEFT JOIN agg_order_payments USING (order_id)
    GROUP BY date_day
)
SELECT
    date_day,
    isodow(date_day) >= 6 AS is_weekend,
    order_count,
    gmv,
    sum(gmv) OVER (ORDER BY date_day ROWS 6 PRECEDING) AS gmv_7d,
    sum(gmv) OVER (PARTITION BY year(date_day) ORDER BY date_day) AS gmv_ytd
FROM days
