"""Joins and business rules shared by marts and reports. None of these models is materialized."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.domain import UNKNOWN_CATEGORY
from ordermill.functions.measures import sum_amount
from ordermill.functions.times import day_of, elapsed_days
from ordermill.operators.joins import broadcast_if_small, lookup_join


def with_order_date(orders: DataFrame) -> DataFrame:
    """Add `order_date`, the purchase date."""
    return orders.withColumn("order_date", day_of("purchased_at"))


def with_delivery_timing(orders: DataFrame) -> DataFrame:
    """Add the delivery duration and the delay against the estimate in days, and an on-time flag.

    All three are null until delivery. A delivery without an estimate is not on time.
    """
    return orders.withColumns(
        {
            "delivery_days": elapsed_days("purchased_at", "delivered_to_customer_at"),
            "delivery_vs_estimate_days": elapsed_days(
                "estimated_delivery_at", "delivered_to_customer_at"
            ),
            "delivered_on_time": F.when(
                F.isnotnull("delivered_to_customer_at"),
                F.expr("(delivered_to_customer_at <= estimated_delivery_at) IS TRUE"),
            ),
        }
    )


def with_account(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the customer's unique id and address to each order; null if no account matches."""
    accounts = customers.selectExpr(
        "customer_id",
        "customer_unique_id",
        "state AS customer_state",
        "city AS customer_city",
        "zip_code_prefix AS customer_prefix",
    )
    return lookup_join(orders, accounts, "customer_id", "left")


def orders_enriched(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each order with its customer details and delivery timing."""
    return with_delivery_timing(with_account(orders, customers)).select(
        "order_id",
        "customer_id",
        "customer_unique_id",
        "customer_state",
        "customer_city",
        "order_status",
        "purchased_at",
        "approved_at",
        "delivered_to_customer_at",
        "estimated_delivery_at",
        "delivery_days",
        "delivery_vs_estimate_days",
        "delivered_on_time",
    )


def line_totals(lines: DataFrame) -> DataFrame:
    """Aggregate the item count, total price and total freight per order."""
    return lines.groupBy("order_id").agg(
        F.count("*").alias("item_count"),
        sum_amount("price").alias("items_price"),
        sum_amount("freight_value").alias("freight_value"),
    )


def payment_totals(payments: DataFrame) -> DataFrame:
    """Aggregate the payment count and total payment value per order."""
    return payments.groupBy("order_id").agg(
        F.count("*").alias("payment_count"),
        sum_amount("payment_value").alias("total_payment_value"),
    )


def review_scores(reviews: DataFrame) -> DataFrame:
    """Return the maximum review score per order."""
    return reviews.groupBy("order_id").agg(F.max("review_score").alias("review_score"))


# The next three joins are one-to-one, so they have no key skew and share the same partitioning.


def with_line_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Add `line_totals`. An order without lines has zero items and null sums."""
    joined = orders.join(line_totals(lines), "order_id", "left")
    return joined.withColumn("item_count", F.coalesce("item_count", F.lit(0)))


def with_payment_totals(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Add `payment_totals`; nulls for an order without payments."""
    return orders.join(payment_totals(payments), "order_id", "left")


def with_review_score(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add `review_score`; null for an order without a scored review."""
    return orders.join(review_scores(reviews), "order_id", "left")


def with_daily_rate(rows: DataFrame, daily_rates: DataFrame) -> DataFrame:
    """Add `brl_per_usd` for `order_date`. The broadcast table has one row per calendar day."""
    rates = daily_rates.selectExpr("date_day AS order_date", "brl_per_usd")
    return rows.join(F.broadcast(rates), "order_date", "left")


def with_translated_category(rows: DataFrame, translations: DataFrame) -> DataFrame:
    """Translate the category to English, falling back to the original name, then 'unknown'."""
    lookup = broadcast_if_small(translations)
    category = F.coalesce(
        "category_name_english", "product_category_name", F.lit(UNKNOWN_CATEGORY)
    )
    translated = lookup_join(rows, lookup, "product_category_name", "left")
    return translated.withColumn("product_category", category).drop(
        *translations.columns
    )


def gross_value() -> Column:
    """Return a line's price plus freight as `gross_item_value`; null if either is null."""
    return F.expr("price + freight_value").alias("gross_item_value")


def lines_with_value_and_category(
    lines: DataFrame, products: DataFrame, translations: DataFrame
) -> DataFrame:
    """Return each line with its gross value and category ('unknown' if no product matches)."""
    product_categories = products.select("product_id", "product_category_name")
    joined = lookup_join(lines, product_categories, "product_id", "left")
    return with_translated_category(joined, translations).select("*", gross_value())


def lines_with_order_date(
    lines: DataFrame, orders: DataFrame, keep_unknown_orders: bool = True
) -> DataFrame:
    """Return each line with the purchase time and `order_date` of its order."""
    how = "left" if keep_unknown_orders else "inner"
    purchases = orders.select("order_id", "purchased_at")
    return with_order_date(lookup_join(lines, purchases, "order_id", how))


def product_sales(
    lines: DataFrame, products: DataFrame, translations: DataFrame
) -> DataFrame:
    """Return sales and category per product, aggregating before the join to avoid key skew."""
    sales = lines.groupBy("product_id").agg(
        F.count("*").alias("units"), sum_amount(gross_value()).alias("gross_item_value")
    )
    product_categories = products.select("product_id", "product_category_name")
    return with_translated_category(
        sales.join(product_categories, "product_id", "left"), translations
    )


def order_items_joined(
    lines: DataFrame,
    products: DataFrame,
    translations: DataFrame,
    orders: DataFrame,
    keep_unknown_orders: bool = True,
) -> DataFrame:
    """Return each line with its category, gross value and purchase time, if its order has one."""
    # Join orders first so that a date filter reduces the lines before the product join.
    dated_lines = lines_with_order_date(lines, orders, keep_unknown_orders)
    return lines_with_value_and_category(dated_lines, products, translations).select(
        "order_id",
        "order_item_number",
        "product_id",
        "seller_id",
        "product_category",
        "price",
        "freight_value",
        "gross_item_value",
        "purchased_at",
        "order_date",
    )


def with_origin(
    lines: DataFrame, sellers: DataFrame, geography: DataFrame
) -> DataFrame:
    """Add seller coordinates to each line, using the maximum zip prefix for duplicate sellers."""
    addresses = sellers.groupBy("seller_id").agg(
        F.max("zip_code_prefix").alias("seller_prefix")
    )
    origins = _with_position(addresses, geography, "seller_prefix", "origin")
    return lookup_join(lines, origins, "seller_id", "left")


def with_destination(orders: DataFrame, geography: DataFrame) -> DataFrame:
    """Add customer coordinates to orders already enriched by `with_account`."""
    return _with_position(orders, geography, "customer_prefix", "destination")


def _with_position(
    rows: DataFrame, geography: DataFrame, prefix_col: str, output_col: str
) -> DataFrame:
    coordinates = geography.selectExpr(
        f"zip_code_prefix AS {prefix_col}",
        f"struct(latitude, longitude) AS {output_col}",
    )
    return lookup_join(rows, coordinates, prefix_col, "left")


def daily_sales(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate line count and GMV by order date, customer state and category.

    `orders` must already be enriched by `with_account`. Lines with no matching order are dropped.
    """
    order_lookup = with_order_date(orders).select(
        "order_id", "order_date", "customer_state"
    )
    return (
        lookup_join(lines, order_lookup, "order_id")
        .groupBy("order_date", "customer_state", "product_category")
        .agg(
            F.count("*").alias("line_count"),
            sum_amount("gross_item_value").alias("gmv"),
        )
    )
