SELECT
    date_trunc('month', date_day)::DATE AS month,
    avg(brl_per_usd)::DECIMAL(22, 10)::DECIMAL(12, 4) AS brl_per_usd
FROM dim_fx_rates
GROUP BY month
