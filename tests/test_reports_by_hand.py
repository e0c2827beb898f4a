"""Tests for reports on a synthetic six-order dataset, with hand-calculated expected rows."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest

from ordermill.catalog import QUERIES
from tests.support.comparison import assert_table
from tests.support.shop import day_response, row, write_shop

JANUARY = date(2017, 1, 1)
MARCH = date(2017, 3, 1)
MONEY = "decimal(22,2)"


def order(
    order_id,
    customer_id,
    purchased_at,
    delivered_at=None,
    estimated_at=None,
    shipped_at=None,
):
    return (
        order_id,
        customer_id,
        "delivered",
        purchased_at,
        purchased_at,
        shipped_at,
        delivered_at,
        estimated_at,
    )


def extract_time(day):
    return datetime(2017, 1, day, 3)


SHOP = {
    "raw_orders": [
        order("a", "ann 1", "2017-01-02", "2017-01-04", "2017-01-04", "2017-01-03"),
        order("b", "ann 2", "2017-01-02", "2017-01-08", "2017-01-05", "2017-01-01"),
        order("c", "ann 2", "2017-03-04 12:00", "2017-03-08 12:00"),
        order("d", "bob", "2017-01-07"),
        order("e", "no such account", "n/a", "2017-01-09", "2017-01-10"),
        order("f", "nameless 1", "2016-12-31"),
    ],
    "raw_customers": [
        ("ann 1", "ann", "100", "x", "AA"),
        ("ann 2", "ann", "200", "x", "AA"),
        ("bob", "bob", "999", "x", "BB"),
        ("nameless 1", "", None, None, None),
        ("nameless 2", None, None, None, None),
    ],
    "raw_order_items": [
        ("a", "1", "novel", "sue", "2017-01-02", "10", "2"),
        ("a", "1", "novel", "sue", "2017-01-02", "10", "2"),
        ("a", "2", "ball", "tom", None, "5.995", "2"),
        ("b", "1", "atlas", "tom", "2017-01-01", "20", "4"),
        ("c", "1", "novel", "sue", None, "7", "n/a"),
        ("d", "1", "no such product", "una", None, "30", "2"),
        ("e", "1", "ball", None, None, "1", "1"),
        ("no such order", "1", "ball", "sue", None, "3", "0"),
    ],
    "raw_products": [
        row("raw_products", product_id=product, product_category_name=category)
        for product, category in [
            ("novel", "livros"),
            ("atlas", "livros"),
            ("ball", "jogos"),
        ]
    ],
    "raw_category_translation": [("livros", "books")],
    "raw_order_payments": [
        ("a", "1", "voucher", "0", "10"),
        ("a", "1", "voucher", "0", "10"),
        ("a", "2", "boleto", None, "10"),
        ("b", "1", "voucher", "3", "10"),
        ("c", "1", "", "2", "n/a"),
        ("f", "1", "boleto", "1", "5"),
        ("no such order", "1", "boleto", "1", "99"),
    ],
    "raw_order_reviews": [
        row("raw_order_reviews", order_id=order_id, review_score=score)
        for order_id, score in zip("aaabcd", ["1", "5", "5", "1", "3", ""], strict=True)
    ],
    "raw_sellers": [
        ("sue", "050", "x", "AA"),
        ("sue", "100", "x", "AA"),
        ("tom", "100", "x", "AA"),
    ],
    "raw_geolocation": [
        ("100", "0", "0", "x", "AA"),
        ("200", "0", "2", "x", "AA"),
        ("200", "", "4", "x", "AA"),
    ],
    "raw_fx_rates": [
        ("2017-01-02", "USD", "BRL", "2", extract_time(2)),
        ("2017-01-06", "USD", "BRL", "3.9999995", extract_time(6)),
        ("2017-03-01", "USD", "BRL", "0", extract_time(9)),
    ],
    "raw_fx_responses": [day_response(1, "2017-01-02", "2017-01-02", 5.0)],
    "raw_order_extracts": [
        (order_id, status, None, extract_time(day), extract_time(9))
        for order_id, status, day in [
            ("a", "created", 2),
            ("a", "created", 2),
            ("a", "approved", 3),
            ("a", "shipped", 3),
            ("a", "delivered", 5),
            ("b", "created", 2),
            ("b", "", 4),
        ]
    ],
}


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    data_dir = write_shop(SHOP, tmp_path_factory.mktemp("shop"))
    return lambda query_name: QUERIES[query_name](spark, data_dir)


def test_delivery_is_on_time_at_exact_estimate_but_not_with_null_estimate(report):
    assert_table(
        report("delivery_vs_estimate_by_state"),
        """customer_state string, delivered_orders bigint, avg_delivery_days double,
           avg_vs_estimate_days double, on_time_rate double""",
        [("AA", 3, 4.0, 1.5, 1 / 3), (None, 1, None, -1.0, 1.0)],
    )


def test_correlations_use_max_review_score_and_exclude_null_factors(report):
    assert_table(
        report("review_delay_correlation"),
        "driver string, order_count bigint, correlation double",
        [
            ("delivery_days", 3, -1.0),
            ("delivery_vs_estimate_days", 2, -1.0),
            ("freight_value", 2, 1.0),
            ("item_count", 3, math.sqrt(3) / 2),
        ],
    )


def test_monthly_gmv_uses_last_known_fx_rate_and_keeps_null_groups(report):
    assert_table(
        report("gmv_by_category_state_month"),
        f"""month date, customer_state string, product_category string, line_count bigint,
            gmv_brl {MONEY}, gmv_usd double""",
        [
            (JANUARY, "AA", "books", 3, 48, 24.0),
            (JANUARY, "AA", "jogos", 1, 8, 4.0),
            (JANUARY, "BB", "unknown", 1, 32, 8.0),
            (MARCH, "AA", "books", 1, None, None),
            (None, None, "jogos", 1, 2, None),
        ],
    )


def test_order_is_counted_once_per_seller(report):
    assert_table(
        report("seller_on_time_rate"),
        """seller_id string, order_count bigint, delivered_orders bigint, on_time_orders bigint,
           on_time_rate double""",
        [("sue", 2, 2, 1, 0.5), ("tom", 2, 2, 1, 0.5), ("una", 1, 0, 0, None)],
    )


def test_accounts_with_null_unique_id_count_as_one_repeat_customer(report):
    assert_table(
        report("repeat_customer_rate"),
        "customers bigint, repeat_customers bigint, repeat_rate double",
        [(3, 2, 2 / 3)],
    )


def test_rolling_7d_gmv_spans_year_boundary_and_ytd_resets(report):
    calendar_df = report("daily_gmv_calendar")
    assert_table(
        calendar_df.where("date_day IN ('2017-01-01', '2017-01-06', '2017-01-07')"),
        f"""date_day date, is_weekend boolean, order_count bigint, gmv {MONEY}, gmv_7d {MONEY},
            gmv_ytd {MONEY}""",
        [
            (JANUARY, True, 0, 0, 5, 0),
            (date(2017, 1, 6), False, 0, 0, 45, 40),
            (date(2017, 1, 7), True, 1, 0, 40, 40),
        ],
    )


def test_subtotals_count_distinct_orders_and_distinguish_data_nulls_from_grouping_nulls(
    report,
):
    assert_table(
        report("gmv_subtotals").where("total_level IN (3, 6, 7)"),
        f"""total_level int, year int, customer_state string, product_category string,
            line_count bigint, order_count bigint, revenue {MONEY}""",
        [
            (3, 2017, None, None, 6, 4, 88),
            (3, None, None, None, 2, 2, 5),
            (6, None, None, "books", 4, 3, 48),
            (6, None, None, "jogos", 3, 3, 13),
            (6, None, None, "unknown", 1, 1, 32),
            (7, None, None, None, 8, 6, 93),
        ],
    )


def test_payment_mix_counts_duplicates_and_has_null_share_for_zero_total(report):
    assert_table(
        report("payment_mix_monthly"),
        f"""month date, payment_type string, payment_count bigint, order_count bigint,
            total_value {MONEY}, value_share double, avg_installments double""",
        [
            (date(2016, 12, 1), "boleto", 1, 1, 5, 1.0, 1.0),
            (JANUARY, "voucher", 3, 2, 30, 0.75, 1.0),
            (JANUARY, "boleto", 1, 1, 10, 0.25, None),
            (MARCH, None, 1, 1, 0, None, 2.0),
        ],
    )


def test_fx_rate_intervals_exclude_orders_before_first_rate(report):
    assert_table(
        report("fx_rate_intervals"),
        """rate_date date, next_rate_date date, brl_per_usd decimal(12,6), days_in_force int,
           order_count bigint""",
        [
            (date(2017, 1, 2), date(2017, 1, 6), 2, 4, 2),
            (date(2017, 1, 6), MARCH, 4, 54, 1),
            (MARCH, None, 0, None, 1),
        ],
    )


def test_revised_fx_rate_restates_only_its_effective_dates(report):
    assert_table(
        report("gmv_usd_restatement").where("month = '2017-01-01'"),
        """month date, order_count bigint, repriced_orders bigint, booked_usd double,
           restated_usd double""",
        [(JANUARY, 3, 2, 20.0, 8.0)],
    )


def test_negative_stage_duration_is_counted_but_excluded_from_average(report):
    assert_table(
        report("order_stage_durations").where("stage <> 'approval'"),
        "month date, stage string, order_count bigint, out_of_sequence bigint, avg_days double",
        [(JANUARY, "handover", 2, 1, 1.0), (JANUARY, "transit", 2, 0, 4.0)],
    )


def test_distance_uses_max_zip_prefix_per_seller(report):
    assert_table(
        report("delivery_by_distance"),
        "band_km int, line_count bigint, avg_freight double, avg_delivery_days double",
        [(0, 3, 2.0, 2.0), (250, 2, 4.0, 5.0), (None, 2, 1.5, None)],
    )


def test_cohort_retention_counts_distinct_customers_per_month(report):
    assert_table(
        report("customer_cohort_retention"),
        """cohort_month date, months_since int, active_customers bigint, cohort_size bigint,
           retention double""",
        [(JANUARY, 0, 2, 2, 1.0), (JANUARY, 2, 1, 2, 0.5)],
    )


def test_purchase_history_breaks_timestamp_ties_by_order_id(report):
    assert_table(
        report("customer_purchase_history"),
        f"""order_id string, customer_unique_id string, purchased_at timestamp_ntz,
            purchase_number bigint, days_since_previous double, paid {MONEY},
            paid_to_date {MONEY}""",
        [
            ("a", "ann", datetime(2017, 1, 2), 1, None, 30, 30),
            ("b", "ann", datetime(2017, 1, 2), 2, 0.0, 10, 40),
            ("c", "ann", datetime(2017, 3, 4, 12), 3, 61.5, 0, 40),
            ("d", "bob", datetime(2017, 1, 7), 1, None, 0, 0),
        ],
    )


def test_sellers_with_equal_revenue_share_a_rank(report):
    assert_table(
        report("seller_monthly_scorecard"),
        f"""seller_id string, month date, line_count bigint, order_count bigint, revenue {MONEY},
            revenue_rank bigint, late_lines bigint, avg_review_score double""",
        [
            ("tom", JANUARY, 2, 2, 32, 1, 0, 3.0),
            ("una", JANUARY, 1, 1, 32, 1, 0, None),
            ("sue", JANUARY, 2, 1, 24, 3, 2, 5.0),
            ("sue", MARCH, 1, 1, 0, 1, 0, 3.0),
        ],
    )


def test_top_products_breaks_revenue_ties_by_product_id(report):
    assert_table(
        report("top_products_per_category"),
        f"""product_category string, position int, product_id string, units bigint,
            revenue {MONEY}, revenue_share double""",
        [
            ("books", 1, "atlas", 1, 24, 0.5),
            ("books", 2, "novel", 2, 24, 0.5),
            ("jogos", 1, "ball", 3, Decimal("13.00"), 1.0),
            ("unknown", 1, "no such product", 1, 32, 1.0),
        ],
    )


def test_category_is_counted_once_per_basket(report):
    assert_table(
        report("category_pairs"),
        """category_a string, category_b string, baskets_both bigint, baskets_a bigint,
           baskets_b bigint, lift double""",
        [("books", "jogos", 1, 3, 3, 6 / 9)],
    )


def test_backlog_uses_max_status_per_extract_and_drops_order_on_missing_status(report):
    backlog_df = report("order_backlog_daily")
    assert backlog_df.count() == 5_480
    assert_table(
        backlog_df.where("open_orders <> 0"),
        "date_day date, order_status string, open_orders bigint",
        [
            (date(2017, 1, 2), "created", 2),
            (date(2017, 1, 3), "created", 1),
            (date(2017, 1, 3), "shipped", 1),
            (date(2017, 1, 4), "shipped", 1),
        ],
    )
