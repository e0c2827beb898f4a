"""Seller performance metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.measures import coalesce_zero, sum_amount
from ordermill.functions.times import month_of
from ordermill.models.intermediate import gross_value
from ordermill.operators.joins import lookup_join
from ordermill.operators.ordered import rank_descending
from ordermill.sources.scratch import materialize


def on_time_rate(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each seller's share of delivered orders that arrived by the estimated date."""
    seller_orders = lines.select("seller_id", "order_id").dropna().distinct()
    counts = (
        lookup_join(
            seller_orders, orders.select("order_id", "delivered_on_time"), "order_id"
        )
        .groupBy("seller_id")
        .agg(
            F.count("*").alias("order_count"),
            F.count("delivered_on_time").alias("delivered_orders"),
            F.count_if("delivered_on_time").alias("on_time_orders"),
        )
    )
    return counts.withColumn(
        "on_time_rate", F.try_divide("on_time_orders", "delivered_orders")
    )


def monthly_scorecard(lines: DataFrame, orders_with_reviews: DataFrame) -> DataFrame:
    """Compute each seller's monthly revenue, rank, late shipments and average review score."""
    orders = orders_with_reviews.where("purchased_at IS NOT NULL").select(
        "order_id",
        month_of("purchased_at").alias("month"),
        "delivered_to_carrier_at",
        "review_score",
    )
    # Aggregate by order first so multi-line orders and their review scores are counted once.
    by_order = (
        lookup_join(lines.where("seller_id IS NOT NULL"), orders, "order_id")
        .groupBy("seller_id", "month", "order_id", "review_score")
        .agg(
            F.count("*").alias("lines"),
            sum_amount(gross_value()).alias("revenue"),
            F.expr("count_if(delivered_to_carrier_at > shipping_limit_at) AS late"),
        )
    )
    by_month = by_order.groupBy("seller_id", "month").agg(
        F.sum("lines").alias("line_count"),
        F.count("*").alias("order_count"),
        coalesce_zero(sum_amount("revenue")).alias("revenue"),
        F.sum("late").alias("late_lines"),
        F.avg("review_score").alias("avg_review_score"),
    )
    scorecards = materialize(by_month, "scorecards")
    return rank_descending(scorecards, ["month"], "revenue", "revenue_rank").select(
        "seller_id",
        "month",
        "line_count",
        "order_count",
        "revenue",
        "revenue_rank",
        "late_lines",
        "avg_review_score",
    )
