"""Reports on order status history."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.domain import CALENDAR_END, CALENDAR_START, UNFINISHED_STATUSES
from ordermill.functions.times import day_of, elapsed_days
from ordermill.models.dimensions import dim_dates
from ordermill.operators.asof import asof_join


def status_at_review(reviews: DataFrame, status_history: DataFrame) -> DataFrame:
    """Join each review to its order's status as of the time the review was answered."""
    responses = reviews.selectExpr(
        "review_id", "order_id", "review_score", "review_answered_at AS answered_at"
    )
    statuses = status_history.select(
        "order_id", "order_status", "valid_from", "valid_to"
    )
    return asof_join(responses, statuses, "order_id", at="answered_at").selectExpr(
        *responses.columns, "order_status AS status_then", "valid_from AS status_since"
    )


def transitions(status_history: DataFrame) -> DataFrame:
    """Count status transitions, with the average and maximum days spent in the prior status."""
    next_status = F.lead("order_status").over(
        Window.partitionBy("order_id").orderBy("valid_from")
    )
    status_changes = status_history.select(
        "order_id",
        F.col("order_status").alias("from_status"),
        next_status.alias("to_status"),
        elapsed_days("valid_from", "valid_to").alias("days"),
    ).where("days IS NOT NULL")
    return status_changes.groupBy("from_status", "to_status").agg(
        F.count("*").alias("transitions"),
        F.countDistinct("order_id").alias("order_count"),
        F.avg("days").alias("avg_days"),
        F.max("days").alias("max_days"),
    )


def daily_backlog(
    status_history: DataFrame, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Count open orders by status at the end of each day.

    Each status version emits +1 on its `valid_from` date and -1 on its `valid_to` date. The backlog
    is the running sum of these deltas, which avoids exploding orders into one row per day.
    """
    deltas = status_history.where(
        F.col("order_status").isin(*UNFINISHED_STATUSES)
    ).selectExpr(
        "order_status", "stack(2, valid_from, 1, valid_to, -1) AS (moment, step)"
    )
    daily_deltas = (
        deltas.where("moment IS NOT NULL")
        .groupBy(
            F.greatest(day_of("moment"), F.lit(start)).alias("date_day"), "order_status"
        )
        .agg(F.sum("step").alias("change"))
    )
    date_spine = dim_dates(status_history.sparkSession, start, end).select(
        "date_day", F.explode(F.lit(list(UNFINISHED_STATUSES))).alias("order_status")
    )
    backlog = F.sum("change").over(
        Window.partitionBy("order_status").orderBy("date_day")
    )
    return date_spine.join(daily_deltas, ["date_day", "order_status"], "left").select(
        "date_day", "order_status", F.coalesce(backlog, F.lit(0)).alias("open_orders")
    )
