SELECT
    try_cast(rate_date AS DATE) AS rate_date,
    nullif(base_currency, '') AS base_currency,
    nullif(quote_currency, '') AS quote_currency,
    try_cast(rate AS DECIMAL(12, 6)) AS brl_per_usd
FROM raw_fx_rates
