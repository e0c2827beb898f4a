WITH days AS (
    SELECT date_day AS load_date
    FROM calendar_days
    WHERE date_day BETWEEN DATE '2017-01-01' AND DATE '2017-03-31'
),
rates AS (
    SELECT DISTINCT ON (rate_date) rate_date, brl_per_usd
    FROM rate_offers
    WHERE request_kind = 'day' AND try_cast(requested_from AS DATE) IN (FROM days)
    ORDER BY requested_from DESC, fetched_at DESC, fetch_id DESC
),
billed AS (SELECT order_id, sum(gross_item_value) AS gross FROM valued_lines GROUP BY ALL),
landed AS (
    SELECT order_id, load_date, line_count FROM orders_by_load_day JOIN days USING (load_date)
),
counts AS (
    SELECT load_date, count(*) AS orders, sum(line_count)::BIGINT AS lines FROM landed GROUP BY ALL
),
amounts AS (
    SELECT
        order_date AS load_date,
        sum(total_payment_value) AS gmv_brl,
        sum(
            sign(total_payment_value) * sign(brl_per_usd)
            * (((abs(total_payment_value) * 200000000)::HUGEINT
                // nullif((abs(brl_per_usd) * 1000000)::HUGEINT, 0) + 1) // 2)
        )::DECIMAL(24, 0) * 0.01 AS gmv_usd,
        sum(gross) AS line_revenue
    FROM landed
    JOIN timed_orders USING (order_id)
    LEFT JOIN agg_order_payments USING (order_id)
    LEFT JOIN billed USING (order_id)
    ASOF LEFT JOIN rates ON order_date >= rate_date
    GROUP BY order_date
)
SELECT
    load_date, coalesce(orders, 0) AS landed_orders, coalesce(lines, 0) AS landed_lines,
    gmv_brl, gmv_usd, line_revenue
FROM days
LEFT JOIN counts USING (load_date)
LEFT JOIN amounts USING (load_date)
