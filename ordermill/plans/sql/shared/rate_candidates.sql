SELECT
    rate_date, 'USD' AS base_currency, 'BRL' AS quote_currency, brl_per_usd,
    fetched_at AS loaded_at, request_kind, fetch_id
FROM rate_offers
UNION ALL
SELECT
    try_cast(rate_date AS DATE), base_currency, quote_currency, try_cast(rate AS DECIMAL(12, 6)),
    loaded_at, 'stored', NULL
FROM raw_fx_rates
WHERE try_cast(rate_date AS DATE) IS NOT NULL
