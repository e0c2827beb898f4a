WITH panels(card, position, label, value) AS (
    SELECT 'card_total_orders', 1, NULL::VARCHAR, orders::DECIMAL(24, 4) FROM card_total_orders
    UNION ALL SELECT 'card_total_gmv', 1, NULL, gmv::DECIMAL(24, 4) FROM card_total_gmv
    UNION ALL
    SELECT 'card_monthly_gmv', row_number() OVER (ORDER BY month NULLS LAST), month::VARCHAR,
        gmv::DECIMAL(24, 4)
    FROM card_monthly_gmv
    UNION ALL SELECT 'card_orders_by_state', * FROM card_orders_by_state
    UNION ALL
    SELECT 'card_delivery_by_review', row_number() OVER (ORDER BY review_score),
        review_score::VARCHAR, avg_delivery_days
    FROM card_delivery_by_review
    UNION ALL
    SELECT 'card_top_categories', position, product_category, revenue::DECIMAL(24, 4)
    FROM card_top_categories
    UNION ALL
    SELECT 'card_fx_monthly', row_number() OVER (ORDER BY month), month::VARCHAR, brl_per_usd
    FROM card_fx_monthly
)
SELECT card, position::INTEGER AS position, label, value
FROM panels
