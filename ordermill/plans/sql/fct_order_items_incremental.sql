-- A run's high-water mark is the latest date that any earlier run saw.
WITH marks AS (
    SELECT run, max(max(order_date)) OVER (
        ORDER BY run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS mark
    FROM lines_seen_by_run
    GROUP BY run
)
SELECT * EXCLUDE (run, mark)
FROM lines_seen_by_run
JOIN marks USING (run)
WHERE run = 1 OR order_date > coalesce(mark, DATE '1900-01-01')
QUALIFY run = max(run) OVER (PARTITION BY order_item_id)
