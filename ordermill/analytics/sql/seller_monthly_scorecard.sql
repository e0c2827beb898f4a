WITH sold AS (
    SELECT *, row_number() OVER (PARTITION BY seller_id, order_id) = 1 AS is_first_line
    FROM stg_order_items
    JOIN timed_orders USING (order_id)
    LEFT JOIN agg_order_reviews USING (order_id)
    WHERE seller_id IS NOT NULL AND month IS NOT NULL
)
SELECT
    seller_id,
    month,
    count(*) AS line_count,
    count(DISTINCT order_id) AS order_count,
    coalesce(sum(price + freight_value), 0) AS revenue,
    rank() OVER (PARTITION BY month ORDER BY revenue DESC) AS revenue_rank,
    count(*) FILTER (delivered_to_carrier_at > shipping_limit_at) AS late_lines,
    avg(review_score) FILTER (is_first_line) AS avg_review_score
FROM sold
GROUP BY seller_id, month
