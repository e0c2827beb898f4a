WITH runs(run, cutoff) AS (
    VALUES (1, DATE '2017-07-01'), (2, DATE '2018-01-01'), (3, DATE '2018-07-01'), (4, 'infinity')
),
known AS (
    SELECT run, order_id, max(purchased_at)::DATE AS known_date
    FROM typed_extracts
    JOIN runs ON received_at < cutoff
    GROUP BY ALL
)
SELECT fct_order_items_full.* REPLACE (known_date AS order_date), run
FROM fct_order_items_full
JOIN known USING (order_id)
