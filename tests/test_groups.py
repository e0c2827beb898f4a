"""Test co-purchase and city spelling connected components against brute-force set merging."""

from ordermill.analytics import queries
from tests.support.comparison import assert_rows, connect_duckdb
from tests.support.graphs import merge_overlapping_sets


def test_copurchase_groups(spark, data_dir):
    with connect_duckdb(data_dir) as connection:
        baskets = connection.sql(
            """SELECT list(product_id) FROM raw_order_items WHERE product_id <> ''
               GROUP BY order_id, if(order_id <> '', NULL, product_id)"""
        ).fetchall()
    groups = merge_overlapping_sets(products for (products,) in baskets)
    expected = [
        (product, min(group), len(group)) for group in groups for product in group
    ]
    assert_rows(queries.copurchase_product_groups(spark, data_dir), expected)


def test_city_spelling_groups(spark, data_dir):
    with connect_duckdb(data_dir) as connection:
        connection.sql("""CREATE VIEW points AS
               FROM raw_geolocation AS t(prefix, latitude, longitude, city, state)
               WHERE prefix <> '' AND city <> '' AND state <> ''""")
        count_query = connection.sql(
            "SELECT (state, city), count(*) FROM points GROUP BY 1"
        )
        counts = dict(count_query.fetchall())
        by_prefix = connection.sql(
            "SELECT list((state, city)) FROM points GROUP BY state, prefix"
        )
        groups = merge_overlapping_sets(
            spellings for (spellings,) in by_prefix.fetchall()
        )
    expected = [
        (
            *spelling,
            counts[spelling],
            min(group, key=lambda s: (-counts[s], s))[1],
            len(group),
        )
        for group in groups
        for spelling in group
    ]
    assert_rows(queries.city_spelling_groups(spark, data_dir), expected)
