"""Join a stream of orders with a stream of reviews.

Spark's stream-stream join keeps all rows for a key in one partition, drops rows older than the
watermark, and emits an unmatched order only after later data advances the watermark past it.
Instead, this module stores both sides in date-partitioned tables and joins each batch with only
the partitions in its review window. As a result, either stream may run ahead, skewed order IDs
are split like any skewed join key, and the unreviewed orders table is correct after every batch.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ordermill.frames import cached
from ordermill.functions.times import day_of
from ordermill.models.staging import stage
from ordermill.operators.joins import lookup_join
from ordermill.operators.merge import stored_days
from ordermill.session import run_together
from ordermill.sources.store import StoreView, Table, TableStore, Transaction
from ordermill.streaming.runner import build_batch_writer

# A review matches only if it is answered within this many days after the purchase, inclusive.
REVIEW_WINDOW_DAYS = 60

SEEN_ORDERS = Table("seen_orders", partition_by="day")
SEEN_REVIEWS = Table("seen_reviews", partition_by="day")
UNREVIEWED_ORDERS = Table("unreviewed_orders", partition_by="day")
REVIEW_MATCHES = Table("review_matches")


def match_reviews(
    order_stream: DataFrame, review_stream: DataFrame, store: TableStore
) -> DataStreamWriter:
    """Store each order's reviews within the window, and track orders with no review yet.

    Each order is assumed to arrive once. Reviews may be redelivered and are deduplicated.
    """
    orders = stage("stg_orders", order_stream).select(
        "order_id", "purchased_at", day_of("purchased_at").alias("day")
    )
    # Wrap the review fields in a struct so that comparing them is null-safe.
    reviews = stage("stg_order_reviews", review_stream).select(
        "order_id",
        F.expr(
            "struct(review_id, review_score, review_answered_at AS answered_at) AS review"
        ),
        day_of("review_answered_at").alias("day"),
    )
    events = orders.unionByName(reviews, allowMissingColumns=True)
    valid_events = events.dropna(subset=["order_id", "day"])
    return build_batch_writer(valid_events, store, "match_reviews", _match_batch)


def review_outcomes(view: StoreView) -> DataFrame:
    """Return one row per match, plus one with null review columns per unreviewed order."""
    unreviewed = view.read(UNREVIEWED_ORDERS).drop("day")
    return view.read(REVIEW_MATCHES).unionByName(unreviewed, allowMissingColumns=True)


def _match_batch(transaction: Transaction, batch: DataFrame) -> None:
    read_partitions = partial(stored_days, transaction)
    event_days = (
        batch.selectExpr("day", "review IS NULL AS is_order").distinct().collect()
    )
    order_days = {day for day, is_order in event_days if is_order}
    review_days = {day for day, is_order in event_days if not is_order}
    lookback_days = _expand_days(review_days, -REVIEW_WINDOW_DAYS)
    lookahead_days = _expand_days(order_days, REVIEW_WINDOW_DAYS)

    new_orders = batch.where("review IS NULL").drop("review")
    batch_reviews = batch.where("review IS NOT NULL").drop("purchased_at").distinct()
    seen_reviews = read_partitions(SEEN_REVIEWS, review_days, batch_reviews)
    new_reviews = batch_reviews.join(seen_reviews, ["order_id", "review"], "left_anti")
    matches = _new_matches(
        _union_old_and_new(
            read_partitions(SEEN_ORDERS, lookback_days, new_orders),
            new_orders,
            "order_is_new",
        ),
        _union_old_and_new(
            read_partitions(SEEN_REVIEWS, lookahead_days, batch_reviews),
            new_reviews,
            "review_is_new",
        ),
    )
    unreviewed = read_partitions(
        UNREVIEWED_ORDERS, lookback_days, new_orders
    ).unionByName(new_orders)
    unreviewed = unreviewed.join(
        matches.select("order_id").distinct(), "order_id", "left_anti"
    )

    with cached(new_reviews), cached(matches):
        run_together(
            transaction.spark,
            lambda: transaction.append(SEEN_ORDERS, new_orders),
            lambda: transaction.append(SEEN_REVIEWS, new_reviews),
            lambda: transaction.append(REVIEW_MATCHES, matches),
            lambda: transaction.replace_days(
                UNREVIEWED_ORDERS, unreviewed, lookback_days
            ),
        )


def _union_old_and_new(old: DataFrame, new: DataFrame, flag_col: str) -> DataFrame:
    combined = old.withColumn(flag_col, F.lit(False)).unionByName(
        new.withColumn(flag_col, F.lit(True))
    )
    return combined.drop("day")


def _new_matches(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Join reviews to orders within the window, excluding pairs matched in earlier batches."""
    window_end = f"purchased_at + INTERVAL {REVIEW_WINDOW_DAYS} DAYS"
    return (
        lookup_join(reviews, orders, "order_id")
        .where("review_is_new OR order_is_new")
        .where(f"review.answered_at BETWEEN purchased_at AND {window_end}")
        .select("order_id", "purchased_at", "review.*")
    )


def _expand_days(days: set[date], max_offset: int) -> set[date]:
    """Return `days` plus all dates up to `max_offset` days after them (before, if negative)."""
    offsets = range(min(max_offset, 0), max(max_offset, 0) + 1)
    ordinals = {day.toordinal() + offset for day in days for offset in offsets}
    return {
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    }
