WITH factors AS (
    SELECT
        review_score, delivery_vs_estimate_days, delivery_days,
        freight_value::DOUBLE AS freight_value, coalesce(item_count, 0)::DOUBLE AS item_count
    FROM timed_orders
    LEFT JOIN agg_order_reviews USING (order_id)
    LEFT JOIN agg_order_items USING (order_id)
)
SELECT
    driver,
    count(value + review_score) AS order_count,
    nullif(corr(value, review_score), 'NaN'::DOUBLE) AS correlation
FROM factors UNPIVOT INCLUDE NULLS (value FOR driver IN (COLUMNS(* EXCLUDE (review_score))))
GROUP BY driver
