WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_category) AS baskets
    FROM (SELECT DISTINCT order_id, product_category FROM valued_lines WHERE order_id IS NOT NULL)
)
SELECT
    a.product_category AS category_a,
    b.product_category AS category_b,
    count(*) AS baskets_both,
    a.baskets AS baskets_a,
    b.baskets AS baskets_b,
    count(*) * (SELECT count(DISTINCT order_id) FROM members) / (a.baskets * b.baskets) AS lift
FROM members AS a
JOIN members AS b ON a.order_id = b.order_id AND a.product_category < b.product_category
GROUP BY category_a, category_b, a.baskets, b.baskets
