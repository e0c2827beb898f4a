WITH verdicts AS (
    SELECT model, count(*) FILTER (status = 'fail') AS failed, bool_or(status = 'warn') AS warned
    FROM (FROM dq_staging_suite UNION ALL FROM dq_marts_suite)
    GROUP BY model
),
lineage(model, ancestors) AS (
    VALUES
        ('dim_customers', ['stg_customers']),
        ('dim_sellers', ['stg_sellers']),
        ('dim_geography', ['stg_geolocation']),
        ('dim_products', ['stg_products', 'stg_category_translation']),
        ('dim_fx_rates', ['stg_fx_rates', 'dim_dates']),
        ('fct_payments', ['stg_order_payments']),
        ('order_status_snapshot', ['stg_orders']),
        ('fct_order_items', [
            'stg_products', 'stg_category_translation', 'stg_order_items', 'stg_orders'
        ]),
        ('fct_orders', [
            'stg_fx_rates', 'dim_dates', 'dim_fx_rates', 'stg_orders', 'stg_customers',
            'stg_order_items', 'stg_order_payments', 'stg_order_reviews'
        ])
),
sizes AS (
    SELECT DISTINCT model, row_count FROM staging_layer
    UNION ALL SELECT model, row_count FROM star_schema_full_refresh
    UNION ALL SELECT 'order_status_snapshot', count(*) FROM stg_orders
),
blocked AS (
    SELECT DISTINCT lineage.model, true AS skipped
    FROM lineage
    JOIN verdicts ON list_contains(ancestors, verdicts.model) AND failed > 0
)
SELECT
    model,
    CASE WHEN skipped THEN 'skipped' WHEN failed > 0 THEN 'fail' WHEN warned THEN 'warn'
        ELSE 'pass' END AS status,
    if(skipped, NULL, row_count) AS row_count,
    if(skipped, NULL, coalesce(failed, 0)) AS failed_checks
FROM sizes
LEFT JOIN verdicts USING (model)
LEFT JOIN blocked USING (model)
