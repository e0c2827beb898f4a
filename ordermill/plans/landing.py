"""Ingestion of the shop's source tables into the raw layer, preserving the exported strings."""

from collections.abc import Collection, Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ordermill.functions.parsing import DAY
from ordermill.functions.times import date_isin
from ordermill.models.intermediate import with_line_totals
from ordermill.models.staging import stage
from ordermill.operators.joins import lookup_join
from ordermill.session import map_concurrently
from ordermill.sources.raw import RawSource
from ordermill.sources.schemas import LOAD_DAY, REFERENCE_TABLES
from ordermill.sources.store import StoreView, Table, TableStore, Transaction

LANDED_ORDERS = Table("raw_orders", partition_by=LOAD_DAY)
LANDED_LINES = Table("raw_order_items", partition_by=LOAD_DAY)


def load_reference_tables(
    source: RawSource, store: TableStore, tables: Iterable[str] = REFERENCE_TABLES
) -> dict[str, int]:
    """Overwrite each reference table and return the row counts by table.

    The load is atomic: if any table fails, none is changed.
    """
    with store.transaction() as transaction:

        def load_table(table: str) -> tuple[str, int]:
            observation = Observation()
            df = source(table).observe(observation, F.count("*").alias("rows"))
            transaction.replace(Table(table), df)
            return table, observation.get["rows"]

        return dict(map_concurrently(store.spark, load_table, tables))


def load_day_of_order() -> Column:
    """Parse the date prefix of a raw order's purchase timestamp; null if it is not a valid date."""
    return DAY.read("left(order_purchase_timestamp, 10)")


def filter_orders_by_days(orders: DataFrame, days: Collection[date]) -> DataFrame:
    """Filter raw orders to the given purchase dates and add the partition column."""
    purchase_text = F.col("order_purchase_timestamp")
    # Unlike the exact date filter, this range predicate is pushed down to enable data skipping.
    in_range = (purchase_text >= str(min(days))) & (
        purchase_text < str(max(days) + timedelta(1))
    )
    dated_orders = orders.where(in_range).withColumn(LOAD_DAY, load_day_of_order())
    return dated_orders.where(date_isin(LOAD_DAY, days))


def write_days(
    source: RawSource, transaction: Transaction, days: Collection[date]
) -> None:
    """Overwrite the days' order and line partitions in a transaction, reading each source once."""
    transaction.replace_days(
        LANDED_ORDERS, filter_orders_by_days(source("raw_orders"), days), days
    )
    order_days = (
        transaction.read(LANDED_ORDERS, days).select("order_id", LOAD_DAY).distinct()
    )
    lines = source("raw_order_items")
    dated_lines = lookup_join(lines, order_days, "order_id").select(
        lines["*"], LOAD_DAY
    )
    transaction.replace_days(LANDED_LINES, dated_lines, days)


def load_order_days(
    source: RawSource, store: TableStore, days: Collection[date]
) -> None:
    """Atomically overwrite the order and line partitions for `days` with the source data.

    A partition with no source orders ends up empty; other partitions are unchanged.
    """
    if days:
        with store.transaction() as transaction:
            write_days(source, transaction, days)


def landed_orders(raw_view: StoreView) -> DataFrame:
    """Return the ingested raw orders, each with the count and total price of its stored lines."""
    lines = stage("stg_order_items", raw_view.read(LANDED_LINES))
    return with_line_totals(raw_view.read(LANDED_ORDERS), lines).selectExpr(
        "order_id",
        f"string({LOAD_DAY}) AS {LOAD_DAY}",
        "order_status",
        "order_purchase_timestamp",
        "item_count AS line_count",
        "items_price AS lines_price",
    )


def landed_counts(raw_view: StoreView) -> DataFrame:
    """Count the ingested orders and lines in each non-empty date partition."""
    orders = raw_view.read(LANDED_ORDERS).select(
        LOAD_DAY, F.lit(True).alias("is_order")
    )
    lines = raw_view.read(LANDED_LINES).select(LOAD_DAY, F.lit(False).alias("is_order"))
    return (
        orders.unionByName(lines)
        .groupBy(F.col(LOAD_DAY).alias("load_date"))
        .agg(
            F.expr("count_if(is_order) AS stored_orders"),
            F.expr("count_if(NOT is_order) AS stored_lines"),
        )
    )
