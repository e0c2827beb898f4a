"""The three fact tables of the star schema, built from staging models and dimensions."""

from pyspark.sql import DataFrame

from ordermill.functions.keys import surrogate_key
from ordermill.functions.measures import convert_to_usd
from ordermill.models.intermediate import (
    order_items_joined,
    orders_enriched,
    with_daily_rate,
    with_line_totals,
    with_order_date,
    with_payment_totals,
    with_review_score,
)


def fct_orders(
    orders: DataFrame,
    customers: DataFrame,
    lines: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
    daily_rates: DataFrame,
) -> DataFrame:
    """Return one row per order, with delivery, basket, payment and review measures."""
    orders_with_measures = (
        orders_enriched(orders, customers)
        .transform(with_line_totals, lines)
        .transform(with_payment_totals, payments)
        .transform(with_review_score, reviews)
        .transform(with_order_date)
        .transform(with_daily_rate, daily_rates)
    )
    return orders_with_measures.select(
        "order_id",
        surrogate_key("customer_unique_id").alias("customer_key"),
        "order_status",
        "purchased_at",
        "order_date",
        "customer_state",
        "delivery_days",
        "delivery_vs_estimate_days",
        "delivered_on_time",
        "item_count",
        "items_price",
        "freight_value",
        "total_payment_value",
        "brl_per_usd",
        convert_to_usd("total_payment_value", "brl_per_usd").alias(
            "total_payment_value_usd"
        ),
        "review_score",
    )


def fct_order_items(
    lines: DataFrame,
    products: DataFrame,
    translations: DataFrame,
    orders: DataFrame,
    keep_unknown_orders: bool = True,
) -> DataFrame:
    """Return order lines with a surrogate key, including duplicates and unknown products."""
    joined = order_items_joined(
        lines, products, translations, orders, keep_unknown_orders
    )
    key = surrogate_key("order_id", "order_item_number")
    return joined.select(key.alias("order_item_id"), "*").drop("purchased_at")


def fct_payments(payments: DataFrame) -> DataFrame:
    """Return all payment records with a surrogate key; duplicates share the same key."""
    return payments.select(
        surrogate_key("order_id", "payment_sequential").alias("payment_id"), "*"
    )
