WITH purchases AS (
    SELECT
        customer_unique_id, month, min(month) OVER (PARTITION BY customer_unique_id) AS cohort_month
    FROM timed_orders
    JOIN stg_customers USING (customer_id)
    WHERE month IS NOT NULL AND customer_unique_id IS NOT NULL
),
cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_unique_id) AS cohort_size
    FROM purchases
    GROUP BY ALL
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, month)::INTEGER AS months_since,
    count(DISTINCT customer_unique_id) AS active_customers,
    cohort_size,
    active_customers / cohort_size AS retention
FROM purchases
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, month, cohort_size
