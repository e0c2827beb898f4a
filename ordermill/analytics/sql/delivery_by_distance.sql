WITH addresses AS (SELECT seller_id, max(zip_code_prefix) AS prefix FROM stg_sellers GROUP BY ALL),
routes AS (
    SELECT
        freight_value,
        delivery_days,
        2 * 6371 * asin(sqrt(
            sin(radians(b.latitude - a.latitude) / 2) ^ 2
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * sin(radians(b.longitude - a.longitude) / 2) ^ 2
        )) AS km
    FROM stg_order_items
    JOIN timed_orders USING (order_id)
    LEFT JOIN stg_customers USING (customer_id)
    LEFT JOIN addresses USING (seller_id)
    LEFT JOIN dim_geography AS a ON a.zip_code_prefix = addresses.prefix
    LEFT JOIN dim_geography AS b ON b.zip_code_prefix = stg_customers.zip_code_prefix
)
SELECT
    (floor(km / 250) * 250)::INTEGER AS band_km,
    count(*) AS line_count,
    avg(freight_value) AS avg_freight,
    avg(delivery_days) AS avg_delivery_days
FROM routes
GROUP BY band_km
