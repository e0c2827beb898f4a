"""Test that sketch-based reports stay within their stated error bounds of the exact results."""

import pytest

from ordermill.analytics import queries as analytics
from ordermill.quality import queries as quality
from ordermill.sql_definitions import sql_definitions
from tests.support.comparison import connect_duckdb

pytestmark = pytest.mark.parametrize(
    "data_dir", ["large_dir", "awkward_dir"], indirect=True
)


@pytest.fixture
def exact(data_dir):
    with connect_duckdb(data_dir) as connection:
        connection.sql(
            f"CREATE VIEW orders AS {sql_definitions()['int_orders_enriched']}"
        )
        yield lambda sql: connection.sql(sql).fetchall()


def test_approx_distinct_customers_within_tolerance(spark, data_dir, exact):
    exact_counts = {
        (["month_state", "month", "state", "all"][level], month, state): counts
        for level, month, state, *counts in exact(
            """SELECT grouping(month, customer_state), month, customer_state,
                      count(*), count(DISTINCT customer_unique_id)
               FROM (SELECT *, date_trunc('month', purchased_at)::DATE AS month FROM orders)
               WHERE month IS NOT NULL AND customer_unique_id IS NOT NULL
               GROUP BY CUBE (month, customer_state)"""
        )
    }
    rows = analytics.approx_customers_by_state_month(spark, data_dir).collect()
    assert len(rows) == len(exact_counts)
    for *group_key, order_count, estimate in rows:
        exact_orders, exact_customers = exact_counts[tuple(group_key)]
        assert order_count == exact_orders
        assert abs(estimate - exact_customers) <= max(0.05 * exact_customers, 1)


def test_approx_delivery_percentiles_within_tolerance(spark, data_dir, exact):
    days_by_state = dict(exact("""SELECT customer_state, list(round(delivery_days, 9))
               FROM orders WHERE delivery_days IS NOT NULL GROUP BY ALL"""))
    rows = analytics.approx_delivery_percentiles(spark, data_dir).collect()
    assert len(rows) == len(days_by_state)
    for state, order_count, *estimates in rows:
        days = days_by_state[state]
        assert order_count == len(days)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            lower_rank = sum(day < estimate - 1e-8 for day in days)
            upper_rank = sum(day <= estimate + 1e-8 for day in days)
            assert lower_rank < upper_rank
            assert (
                lower_rank / len(days) - 0.005
                <= quantile
                <= upper_rank / len(days) + 0.005
            )


def test_approx_key_uniqueness_within_tolerance(spark, data_dir, exact):
    rows = quality.approx_key_uniqueness(spark, data_dir).collect()
    assert len(rows) == 9
    for table, column, row_count, non_null_count, estimate, proportion in rows:
        expr = f"nullif({column}, '')"
        (expected,) = exact(
            f"SELECT count(*), count({expr}), count(DISTINCT {expr}) FROM {table}"
        )
        assert (row_count, non_null_count) == expected[:2]
        assert abs(estimate - expected[2]) <= max(0.05 * expected[2], 2)
        assert proportion == estimate / non_null_count <= 1


def test_approx_dominant_keys_within_tolerance(spark, data_dir, exact):
    rows = quality.approx_dominant_keys(spark, data_dir).collect()
    for column, table in {
        "seller_id": "raw_order_items",
        "product_id": "raw_order_items",
        "customer_unique_id": "raw_customers",
        "geolocation_zip_code_prefix": "raw_geolocation",
    }.items():
        expected = dict(
            exact(
                f"SELECT {column}, count(*) FROM {table} WHERE {column} > '' GROUP BY 1"
            )
        )
        total = sum(expected.values())
        reported = {row.key_value: row for row in rows if row.column_name == column}
        assert {
            key for key, count in expected.items() if count >= 0.005 * total
        } <= set(reported)
        for key, row in reported.items():
            assert row.total_rows == total
            assert (
                abs(row.approx_rows - expected[key]) <= 0.0025 * total <= expected[key]
            )
