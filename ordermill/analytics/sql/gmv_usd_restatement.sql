WITH revised AS (
    SELECT DISTINCT ON (rate_date) rate_date, brl_per_usd AS new_rate
    FROM rate_candidates
    ORDER BY request_kind = 'stored', loaded_at DESC, fetch_id DESC
),
days AS (
    SELECT date_day, new_rate FROM calendar_days ASOF JOIN revised ON date_day >= rate_date
)
SELECT
    month,
    count(*) AS order_count,
    count(*) FILTER (brl_per_usd IS DISTINCT FROM new_rate) AS repriced_orders,
    sum(total_payment_value::DOUBLE / nullif(brl_per_usd, 0)) AS booked_usd,
    sum(total_payment_value::DOUBLE / nullif(new_rate, 0)) AS restated_usd
FROM timed_orders
LEFT JOIN agg_order_payments USING (order_id)
LEFT JOIN dim_fx_rates ON dim_fx_rates.date_day = order_date
LEFT JOIN days ON days.date_day = order_date
GROUP BY month
