"""Bulk backfills of a date range, equivalent to loading each day in sequence."""

from collections.abc import Sequence
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.frames import create_local_dataframe
from ordermill.functions.measures import sum_amount
from ordermill.functions.times import inclusive_date_range
from ordermill.models.dimensions import dim_dates
from ordermill.models.marts import LINE_FACT, ORDER_FACT
from ordermill.models.staging import Staging
from ordermill.plans.gate import ModelResult, build_models
from ordermill.plans.landing import (
    landed_counts,
    load_order_days,
    load_reference_tables,
    write_days,
)
from ordermill.plans.rates import REQUEST_ORDER, day_responses, load_rates
from ordermill.plans.refresh import refresh_marts
from ordermill.session import run_together
from ordermill.sources.raw import RawSource
from ordermill.sources.schemas import REFERENCE_TABLES
from ordermill.sources.store import StoreView, Table, TableStore
from ordermill.sources.warehouse import Warehouse

COMPLETED_DAYS = Table("completed_days")

# Reference tables that the order and line fact tables depend on.
FACT_INPUTS = (
    "raw_customers",
    "raw_products",
    "raw_order_payments",
    "raw_order_reviews",
    "raw_category_translation",
)

# A resumable backfill reads the sources once per batch; an interruption loses at most one batch.
DAYS_PER_STEP = 366


def land_range(
    source: RawSource,
    raw_store: TableStore,
    start: date,
    end: date,
    reference_tables: Sequence[str] = REFERENCE_TABLES,
) -> None:
    """Ingest the days from `start` to `end` and their exchange rates, reading each source once."""
    days = inclusive_date_range(start, end)
    responses = day_responses(source("raw_fx_responses"), start, end)
    run_together(
        raw_store.spark,
        lambda: load_reference_tables(source, raw_store, reference_tables),
        lambda: load_order_days(source, raw_store, days),
        lambda: load_rates(raw_store, responses, REQUEST_ORDER),
    )


def backfill_warehouse(
    source: RawSource, warehouse: Warehouse, start: date, end: date
) -> list[ModelResult]:
    """Ingest a date range, then build and check every model, fully refreshing the line fact."""
    land_range(source, warehouse.raw, start, end)
    return build_models(
        Staging.landed(warehouse.raw), warehouse, day=end, full_refresh=True
    )


def backfill(source: RawSource, warehouse: Warehouse, start: date, end: date) -> None:
    """Ingest a date range, then rebuild only the order and line facts, without quality checks.

    The facts are rebuilt from all ingested data, because updated reference data and rates also
    affect days outside the range.
    """
    land_range(source, warehouse.raw, start, end, FACT_INPUTS)
    refresh_marts(
        Staging.landed(warehouse.raw),
        warehouse.marts,
        [ORDER_FACT.name, LINE_FACT.name],
    )


def backfill_report(warehouse: Warehouse, start: date, end: date) -> DataFrame:
    """Return the stored order count, line count, GMV and line revenue for each day in a range."""
    marts = warehouse.marts.view()
    load_date = F.col("order_date").alias("load_date")
    orders = marts.read(ORDER_FACT, inclusive_date_range(start, end))
    gmv = orders.groupBy(load_date).agg(
        sum_amount("total_payment_value").alias("gmv_brl"),
        sum_amount("total_payment_value_usd").alias("gmv_usd"),
    )
    lines = marts.read(LINE_FACT, inclusive_date_range(start, end))
    revenue = lines.groupBy(load_date).agg(
        sum_amount("gross_item_value").alias("line_revenue")
    )
    return (
        _counts_by_day(warehouse.raw.view(), start, end)
        .withColumnsRenamed(
            {"stored_orders": "landed_orders", "stored_lines": "landed_lines"}
        )
        .join(gmv, "load_date", "left")
        .join(revenue, "load_date", "left")
    )


def resume_backfill(
    source: RawSource,
    store: TableStore,
    start: date,
    end: date,
    days_per_step: int = DAYS_PER_STEP,
) -> list[date]:
    """Ingest the days in a range that no earlier attempt completed, and return them.

    Each day is checkpointed in the same transaction that writes its orders and lines, so a
    restart needs only the checkpoint. Existing data for an incomplete day is overwritten.
    """
    view = store.view()
    completed = (
        dict(view.read(COMPLETED_DAYS).collect()) if COMPLETED_DAYS in view else {}
    )
    attempt = max(completed.values(), default=0) + 1
    pending_days = [
        day for day in inclusive_date_range(start, end) if day not in completed
    ]

    for days in batched(pending_days, days_per_step):
        checkpoint = create_local_dataframe(
            store.spark,
            [(day, attempt) for day in days],
            "load_date date, completed_by int",
        )
        with store.transaction() as transaction:
            write_days(source, transaction, days)
            transaction.append(COMPLETED_DAYS, checkpoint.coalesce(1))
    return pending_days


def backfill_progress(store: TableStore, start: date, end: date) -> DataFrame:
    """Return each day's order and line counts and the attempt that completed it, if any."""
    raw_view = store.view()
    return (
        _counts_by_day(raw_view, start, end)
        .join(raw_view.read(COMPLETED_DAYS), "load_date", "left")
        .select("load_date", "completed_by", "stored_orders", "stored_lines")
    )


def _counts_by_day(raw_view: StoreView, start: date, end: date) -> DataFrame:
    date_spine = dim_dates(raw_view.spark, start, end).selectExpr(
        "date_day AS load_date"
    )
    return date_spine.join(landed_counts(raw_view), "load_date", "left").fillna(0)
