SELECT review_score, avg(delivery_days)::DECIMAL(22, 10)::DECIMAL(12, 1) AS avg_delivery_days
FROM timed_orders
JOIN agg_order_reviews USING (order_id)
WHERE review_score IS NOT NULL AND delivery_days IS NOT NULL
GROUP BY review_score
