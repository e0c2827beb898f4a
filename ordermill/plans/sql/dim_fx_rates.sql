SELECT date_day, brl_per_usd
FROM calendar_days
ASOF JOIN stg_fx_rates ON date_day >= rate_date
