SELECT
    row_number() OVER (ORDER BY count(*) DESC, state)::INTEGER AS position,
    state AS customer_state,
    count(*) AS orders
FROM stg_orders
JOIN stg_customers USING (customer_id)
WHERE state IS NOT NULL
GROUP BY state
QUALIFY position <= 12
