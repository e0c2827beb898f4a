SELECT
    review_id,
    reviews.order_id,
    review_score,
    review_answered_at AS answered_at,
    order_status AS status_then,
    valid_from AS status_since
FROM stg_order_reviews AS reviews
ASOF LEFT JOIN status_versions
    ON reviews.order_id = status_versions.order_id AND review_answered_at >= valid_from
