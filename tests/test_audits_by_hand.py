"""Test data quality reports and dimensions against hand-computed rows. Bad data is synthetic."""

from datetime import date, datetime

import pytest

from ordermill.catalog import QUERIES
from ordermill.functions.keys import NULL_KEY_PART
from tests.support.comparison import assert_table
from tests.support.shop import hex_id, row, write_shop

MONEY = "decimal(22,2)"
VALUE_COUNTS_SCHEMA = (
    "table_name string, column_name string, {} string, row_count bigint"
)


@pytest.fixture
def report(spark, tmp_path):
    """Run a query on input tables, each given as space-separated column names followed by rows."""

    def run_query(query_name, **tables):
        shop = {
            table: [
                row(table, **dict(zip(names.split(), values, strict=True)))
                for values in rows
            ]
            for table, (names, *rows) in tables.items()
        }
        return QUERIES[query_name](spark, write_shop(shop, tmp_path))

    return run_query


def test_duplicate_keys_distinguish_exact_duplicates_from_conflicts_and_skip_null_keys(
    report,
):
    lines = [("a", "1", "5"), ("a", "1", "5"), ("a", "1", "6"), ("a", "2", "5")]
    assert_table(
        report(
            "dq_duplicate_keys",
            raw_order_items=[
                "order_id order_item_id price",
                *lines,
                *[("a", "x", "5")] * 2,
            ],
            raw_order_reviews=[
                "review_id order_id",
                ("r", ""),
                ("r", None),
                ("", "a"),
                ("", "a"),
            ],
        ),
        "table_name string, key_id string, key_number int, row_count bigint, distinct_rows bigint",
        [("raw_order_items", "a", 1, 3, 2), ("raw_order_reviews", "r", None, 2, 1)],
    )


def test_orphan_keys_use_exact_matching_and_count_duplicates(report):
    assert_table(
        report(
            "dq_orphan_keys",
            raw_orders=["order_id customer_id", ("a", "gone")],
            raw_order_payments=[
                "order_id",
                ("a",),
                ("A",),
                ("A",),
                ("a ",),
                ("",),
                (None,),
            ],
        ),
        VALUE_COUNTS_SCHEMA.format("orphan_value"),
        [
            ("raw_orders", "customer_id", "gone", 1),
            ("raw_order_payments", "order_id", "A", 2),
            ("raw_order_payments", "order_id", "a ", 1),
        ],
    )


def test_bounds_are_inclusive_and_apply_after_rounding(report):
    lines = [
        ("a", "100000.004", "-0.004"),
        ("b", "n/a", "-0.005"),
        ("b", "n/a", "-0.005"),
    ]
    assert_table(
        report(
            "dq_out_of_range",
            raw_order_items=["order_id price freight_value", *lines],
            raw_order_reviews=["order_id review_score", (None, "6"), ("a", "5")],
            raw_orders=[
                "order_id order_purchase_timestamp order_delivered_customer_date",
                ("a", "2017-01-02", "2017-01-01 12:00"),
            ],
            raw_fx_rates=[
                "rate_date rate loaded_at",
                ("2017-01-02", "31", datetime(2017, 1, 3)),
            ],
        ),
        "measure string, record_id string, value double, side string",
        [
            ("freight_value", "b", -0.01, "below"),
            ("freight_value", "b", -0.01, "below"),
            ("review_score", None, 6.0, "above"),
            ("delivery_days", "a", -0.5, "below"),
            ("brl_per_usd", "2017-01-02", 31.0, "above"),
        ],
    )


def test_unaccepted_values_include_null_payment_type_but_not_null_score(report):
    assert_table(
        report(
            "dq_unaccepted_values",
            raw_order_payments=[
                "payment_type",
                ("boleto",),
                ("Boleto",),
                ("",),
                (None,),
            ],
            raw_order_reviews=["review_score", (" 07",), ("7",), ("x",), (None,)],
        ),
        VALUE_COUNTS_SCHEMA.format("bad_value"),
        [
            ("raw_order_payments", "payment_type", "Boleto", 1),
            ("raw_order_payments", "payment_type", None, 2),
            ("raw_order_reviews", "review_score", "7", 2),
        ],
    )


def test_missing_ids_are_not_malformed_and_empty_tables_pass(report):
    valid_id = hex_id("a")
    ids = [
        (value,)
        for value in (
            valid_id,
            valid_id.upper(),
            f"{valid_id}\n",
            f"{valid_id}\n",
            "",
            None,
        )
    ]
    id_format_df = report("dq_id_format", raw_order_payments=["order_id", *ids])
    assert_table(
        id_format_df.where("column_name = 'order_id'"),
        """table_name string, column_name string, row_count bigint, missing bigint,
           failures bigint, status string""",
        [
            ("raw_order_payments", "order_id", 6, 2, 3, "fail"),
            ("raw_orders", "order_id", 0, 0, 0, "pass"),
            ("raw_order_items", "order_id", 0, 0, 0, "pass"),
            ("raw_order_reviews", "order_id", 0, 0, 0, "pass"),
        ],
    )


def test_unparseable_delivery_timestamp_is_treated_as_missing(report):
    orders = [
        ("a", "delivered", None),
        ("b", "delivered", "soon"),
        ("c", "Delivered", None),
    ]
    orders += [("d", "delivered", "2017-01-02"), ("e", None, None)]
    assert_table(
        report(
            "dq_delivered_without_date",
            raw_orders=["order_id order_status order_delivered_customer_date", *orders],
        ),
        "order_id string, failures bigint, status string",
        [("a", 2, "warn"), ("b", 2, "warn")],
    )


def test_monthly_review_mean_passes_at_boundary_or_without_scores(report):
    orders = zip(
        "abcde",
        ["2017-01-01", "2017-01-31", "2017-02-01", "2017-03-01", ""],
        strict=True,
    )
    assert_table(
        report(
            "dq_review_mean_by_month",
            raw_orders=["order_id order_purchase_timestamp", *orders],
            raw_order_reviews=[
                "order_id review_score",
                *zip("aabcez", "143511", strict=True),
            ],
        ),
        "month date, order_count bigint, scored_orders bigint, mean_score double, status string",
        [
            (date(2017, 1, 1), 2, 2, 3.5, "pass"),
            (date(2017, 2, 1), 1, 1, 5.0, "fail"),
            (date(2017, 3, 1), 1, 0, None, "pass"),
        ],
    )


def test_reconciliation_reports_first_issue_per_order(report):
    lines = [
        ("a", "4", "1"),
        ("a", "4", "1"),
        ("b", "4", None),
        ("c", "4", "1"),
        ("d", "4", "1"),
    ]
    payments = [("a", "10"), ("b", "5"), ("c", None), ("z", "2"), (None, "9")]
    assert_table(
        report(
            "dq_payment_reconciliation",
            raw_orders=["order_id", *"abcde"],
            raw_order_items=["order_id price freight_value", *lines],
            raw_order_payments=["order_id payment_value", *payments],
        ),
        f"order_id string, billed {MONEY}, paid {MONEY}, difference {MONEY}, issue string",
        [
            ("b", 4, 5, 1, "overpaid"),
            ("c", 5, 0, -5, "underpaid"),
            ("d", 5, None, None, "no_payments"),
            ("e", None, None, None, "no_lines"),
            ("z", None, 2, None, "unknown_order"),
        ],
    )


def test_staging_rejects_lists_non_empty_unparseable_values(report):
    lines = [("1.5", "12,50"), (" 1 ", "12,50"), ("", " "), (None, "-1.2345")]
    assert_table(
        report("staging_rejects", raw_order_items=["order_item_id price", *lines]),
        VALUE_COUNTS_SCHEMA.format("raw_value"),
        [
            ("raw_order_items", "order_item_id", "1.5", 1),
            ("raw_order_items", "price", "12,50", 2),
            ("raw_order_items", "price", " ", 1),
        ],
    )


def test_dim_customers_counts_distinct_accounts_and_takes_max_of_address_columns(
    report,
):
    accounts = [
        ("1", "ann", "Zed", "BB"),
        ("1", "ann", "Zed", "BB"),
        ("2", "ann", "abe", "AA"),
    ]
    accounts += [("3", "", "", None), (None, None, None, None)]
    columns = "customer_id customer_unique_id customer_city customer_state"
    assert_table(
        report("dim_customers", raw_customers=[columns, *accounts]),
        """customer_unique_id string, customer_key string, order_account_count bigint,
           customer_state string, customer_city string""",
        [
            ("ann", hex_id("ann"), 2, "BB", "abe"),
            (None, hex_id(NULL_KEY_PART), 1, None, None),
        ],
    )


def test_dim_geography_averages_non_null_coordinates_per_zip_prefix(report):
    columns = " ".join(
        f"geolocation_{name}" for name in ("zip_code_prefix", "lat", "lng", "city")
    )
    points = [("01", "1", "", "a")] * 2 + [("01", "7", "5", "B"), ("1", "x", "2", "")]
    assert_table(
        report(
            "dim_geography", raw_geolocation=[columns, *points, ("", "4", "4", "c")]
        ),
        "zip_code_prefix string, state string, city string, latitude double, longitude double",
        [
            ("01", None, "a", 3.0, 5.0),
            ("1", None, None, None, 2.0),
            (None, None, "c", 4.0, 4.0),
        ],
    )
