WITH sales AS (
    SELECT product_category, product_id, count(*) AS units, sum(gross_item_value) AS revenue
    FROM valued_lines
    WHERE product_id IS NOT NULL AND gross_item_value IS NOT NULL
    GROUP BY ALL
)
SELECT
    product_category,
    row_number() OVER (PARTITION BY product_category ORDER BY revenue DESC, product_id)::INTEGER
        AS position,
    product_id,
    units,
    revenue,
    revenue / nullif(sum(revenue) OVER (PARTITION BY product_category), 0) AS revenue_share
FROM sales
QUALIFY position <= 12
