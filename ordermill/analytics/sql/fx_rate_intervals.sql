WITH intervals AS (
    SELECT rate_date, lead(rate_date) OVER (ORDER BY rate_date) AS next_rate_date, brl_per_usd
    FROM (SELECT DISTINCT ON (rate_date) * FROM stg_fx_rates WHERE rate_date IS NOT NULL)
)
SELECT
    intervals.*,
    (next_rate_date - rate_date)::INTEGER AS days_in_force,
    count(order_date) AS order_count
FROM intervals
LEFT JOIN timed_orders
    ON order_date >= rate_date AND order_date < coalesce(next_rate_date, DATE 'infinity')
GROUP BY ALL
