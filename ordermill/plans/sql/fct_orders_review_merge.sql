SELECT
    order_id,
    order_date,
    max(score) AS review_score,
    max(score) FILTER (order_date < '2018-01-01' AND review_answered_at < '2018-01-01')
        AS previous_score,
    CASE
        WHEN (order_date < '2018-01-01') IS NOT TRUE THEN 'inserted'
        WHEN review_score IS DISTINCT FROM previous_score THEN 'updated'
        ELSE 'kept'
    END AS merge_action
FROM timed_orders
LEFT JOIN (SELECT * RENAME (review_score AS score) FROM stg_order_reviews) USING (order_id)
GROUP BY order_id, order_date
