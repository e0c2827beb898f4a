SELECT
    grouping(year, customer_state, product_category)::INTEGER AS total_level,
    year,
    customer_state,
    product_category,
    count(*) AS line_count,
    count(DISTINCT order_id) AS order_count,
    sum(gross_item_value) AS revenue
FROM (
    SELECT *, year(purchased_at)::INTEGER AS year
    FROM valued_lines
    LEFT JOIN int_orders_enriched USING (order_id)
)
GROUP BY CUBE (year, customer_state, product_category)
HAVING count(*) > 0
