"""Tests for the star schema's business rules, using small, hand-verifiable inputs."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from ordermill.analytics import cards
from ordermill.frames import create_local_dataframe
from ordermill.models.dimensions import dim_dates
from ordermill.models.marts import derive_model
from ordermill.models.staging import Staging
from tests.support.comparison import assert_rows
from tests.support.shop import row, make_source


def model(spark, name, **raw_tables):
    return derive_model(Staging(spark, make_source(spark, raw_tables)), name)


def order(order_id, purchased_at=None, delivered_at=None, estimated_at=None):
    return row(
        "raw_orders",
        order_id=order_id,
        order_purchase_timestamp=purchased_at,
        order_delivered_customer_date=delivered_at,
        order_estimated_delivery_date=estimated_at,
    )


def rate(rate_date, brl_per_usd):
    return rate_date, "USD", "BRL", brl_per_usd, datetime(2019, 1, 1)


def test_dim_dates_has_attributes_for_every_day_of_three_years(spark):
    days = [date(2016, 1, 1) + timedelta(offset) for offset in range(1_096)]
    expected = [
        (
            d,
            d.year,
            (d.month + 2) // 3,
            d.month,
            d.day,
            int(f"{d:%w}"),
            f"{d:%A}",
            d.weekday() > 4,
        )
        for d in days
    ]
    assert_rows(dim_dates(spark), expected)


def test_on_time_flag_requires_delivery_by_non_null_estimate(spark):
    orders = [
        order("waiting", "2017-01-01", None, "2017-01-05"),
        order("just in time", "2017-01-01", "2017-01-05", "2017-01-05"),
        order("late", "2017-01-01", "2017-01-05 12:00", "2017-01-05"),
        order("no promise", "2017-01-03", "2017-01-01"),
    ]
    fact_df = model(spark, "fct_orders", raw_orders=orders)
    assert_rows(
        fact_df.select(
            "order_id",
            "delivery_days",
            "delivery_vs_estimate_days",
            "delivered_on_time",
        ),
        [
            ("waiting", None, None, None),
            ("just in time", 4.0, 0.0, True),
            ("late", 4.5, 0.5, False),
            ("no promise", -2.0, None, False),
        ],
    )


def test_item_payment_and_review_joins_do_not_fan_out(spark):
    fact_df = model(
        spark,
        "fct_orders",
        raw_orders=[order("full", "2017-01-08"), order("bare", "2017-01-01")],
        raw_order_items=[row("raw_order_items", order_id="full", price="4")] * 2,
        raw_order_payments=[
            row("raw_order_payments", order_id="full", payment_value="5")
        ]
        * 2,
        raw_order_reviews=[
            row("raw_order_reviews", order_id="full", review_score=s) for s in "24"
        ],
        raw_fx_rates=[rate("2017-01-06", "3")],
    )
    measures = ("item_count", "items_price", "total_payment_value_usd", "review_score")
    assert_rows(
        fact_df.select("order_id", *measures),
        [("full", 2, 8, Decimal("3.33"), 4), ("bare", 0, None, None, None)],
    )


def test_dim_fx_rates_deduplicates_by_date(spark):
    rates = [rate("2018-12-30", "3"), rate(" 2018-12-30", "4"), rate("2019-01-01", "5")]
    assert_rows(
        model(spark, "dim_fx_rates", raw_fx_rates=rates),
        [(date(2018, 12, 30), 4), (date(2018, 12, 31), 4)],
    )


def test_category_falls_back_to_source_name_then_unknown(spark):
    categories = {"a": "livros", "b": "Livros", "c": ""}
    fact_df = model(
        spark,
        "fct_order_items",
        raw_order_items=[
            row("raw_order_items", product_id=product) for product in "abcd"
        ],
        raw_products=[
            row("raw_products", product_id=product, product_category_name=name)
            for product, name in categories.items()
        ],
        raw_category_translation=[("livros", "books")],
    )
    assert_rows(
        fact_df.select("product_id", "product_category"),
        [("a", "books"), ("b", "Livros"), ("c", "unknown"), ("d", "unknown")],
    )


def test_cards_return_rows_in_display_order(spark):
    lines = [("b", 5), ("a", 5), ("c", 5), ("unpriced", None)]
    ranking_df = cards.top_categories(
        create_local_dataframe(
            spark, lines, "product_category string, gross_item_value int"
        ),
        size=3,
    )
    assert [record[:2] for record in ranking_df.collect()] == [
        (1, "unpriced"),
        (2, "a"),
        (3, "b"),
    ]

    orders = [(None, 1), (date(2017, 2, 9), 1), (date(2017, 1, 9), 1)]
    gmv_df = cards.monthly_gmv(
        create_local_dataframe(
            spark, orders, "order_date date, total_payment_value int"
        )
    )
    assert [record.month for record in gmv_df.collect()] == [
        date(2017, 1, 1),
        date(2017, 2, 1),
        None,
    ]
