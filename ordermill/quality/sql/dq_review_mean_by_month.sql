SELECT
    month,
    count(*) AS order_count,
    count(review_score) AS scored_orders,
    avg(review_score) AS mean_score,
    if(mean_score NOT BETWEEN 3.5 AND 4.5, 'fail', 'pass') AS status
FROM timed_orders
LEFT JOIN agg_order_reviews USING (order_id)
WHERE month IS NOT NULL
GROUP BY month
