SELECT
    nullif(review_id, '') AS review_id,
    nullif(order_id, '') AS order_id,
    try_cast(regexp_extract(review_score, '^ *[+-]?\d+ *$') AS INTEGER) AS review_score,
    nullif(review_comment_title, '') AS review_comment_title,
    nullif(review_comment_message, '') AS review_comment_message,
    try_cast(trim(review_creation_date) AS TIMESTAMP) AS review_created_at,
    try_cast(trim(review_answer_timestamp) AS TIMESTAMP) AS review_answered_at
FROM raw_order_reviews
