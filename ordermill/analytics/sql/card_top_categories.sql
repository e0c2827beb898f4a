SELECT
    row_number() OVER (ORDER BY sum(gross_item_value) DESC NULLS FIRST, product_category)::INTEGER
        AS position,
    product_category,
    sum(gross_item_value) AS revenue
FROM valued_lines
GROUP BY product_category
QUALIFY position <= 12
