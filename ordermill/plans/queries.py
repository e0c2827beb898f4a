"""Jobs that build tables from raw data, write them and return the stored results.

`data_dir` is a directory of raw Parquet tables or a warehouse root. A job writes to
`warehouse_dir` if given one; otherwise it uses the cluster's shared scratch directory, and its
tables last until the application ends.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.times import timestamp_ntz_literal
from ordermill.models import facts
from ordermill.models.intermediate import with_order_date
from ordermill.models.marts import LINE_FACT, MARTS
from ordermill.models.staging import Staging
from ordermill.models.status_history import EXTRACT_HISTORY, extracted_orders
from ordermill.plans import backfill, gate, incremental, rates, refresh
from ordermill.sources.raw import open_source
from ordermill.sources.scratch import materialize
from ordermill.sources.store import TableStore
from ordermill.sources.warehouse import Warehouse

# Cutoff dates for replaying history as successive incremental loads.
YEAR_END = date(2018, 1, 1)
HALF_YEARS = (date(2017, 7, 1), YEAR_END, date(2018, 7, 1))


def _stored_mart(
    name: str, spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> DataFrame:
    marts = Warehouse.open(spark, warehouse_dir).marts
    refreshed = refresh.refresh_marts(Staging.open(spark, data_dir), marts, [name])
    return refreshed.read(MARTS[name].table)


def dim_customers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the customer dimension: one row per unique customer, across their accounts."""
    return _stored_mart("dim_customers", spark, data_dir, warehouse_dir)


def dim_products(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the product dimension, with translated categories and typed measures."""
    return _stored_mart("dim_products", spark, data_dir, warehouse_dir)


def dim_sellers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the seller dimension, with a surrogate key and address."""
    return _stored_mart("dim_sellers", spark, data_dir, warehouse_dir)


def dim_geography(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the geography dimension: the mean coordinates of each postal code prefix."""
    return _stored_mart("dim_geography", spark, data_dir, warehouse_dir)


def dim_fx_rates(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the effective exchange rate for each calendar day."""
    return _stored_mart("dim_fx_rates", spark, data_dir, warehouse_dir)


def fct_orders(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the order fact, with delivery, basket, payment, currency and review measures."""
    return _stored_mart("fct_orders", spark, data_dir, warehouse_dir)


def fct_order_items_full(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fully refresh the line fact, partitioned by order date, including lines with a null date."""
    return _stored_mart("fct_order_items", spark, data_dir, warehouse_dir)


def fct_payments(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the payment fact: one row per payment record, with a surrogate key."""
    return _stored_mart("fct_payments", spark, data_dir, warehouse_dir)


def star_schema_full_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild all nine marts and return control totals computed from the stored tables."""
    marts = Warehouse.open(spark, warehouse_dir).marts
    return refresh.control_totals(
        refresh.refresh_marts(Staging.open(spark, data_dir), marts)
    )


def gated_model_build(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build and check all twenty models, and return a per-model status report."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    return gate.build_report(
        spark, gate.build_models(Staging.open(spark, data_dir), warehouse)
    )


def backfill_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    start: date = date(2017, 1, 1),
    end: date = date(2017, 3, 31),
) -> DataFrame:
    """Backfill a date range from sources to facts, and return daily counts, GMV and revenue."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    backfill.backfill(open_source(spark, data_dir), warehouse, start, end)
    return backfill.backfill_report(warehouse, start, end)


def _load_rates_by_request_kind(
    request_kind: str, spark: SparkSession, data_dir: str
) -> DataFrame:
    source = open_source(spark, data_dir)
    store = TableStore.scratch(spark)
    rates.import_rates(store, source("raw_fx_rates"))
    rates.load_rates(
        store, source("raw_fx_responses").where(F.col("request_kind") == request_kind)
    )
    return rates.stored_rates(store)


def load_fx_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all single-day responses into the existing rates, and return the rate table."""
    return _load_rates_by_request_kind("day", spark, data_dir)


def load_fx_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all date-range responses into the existing rates, and return the rate table."""
    return _load_rates_by_request_kind("range", spark, data_dir)


def order_status_snapshot(
    spark: SparkSession, data_dir: str, cutoff: date = YEAR_END
) -> DataFrame:
    """Write the status history from the extracts before `cutoff`, then merge in the rest."""
    extracts = Staging.open(spark, data_dir).extracts
    store = TableStore.scratch(spark)
    before_cutoff = F.col("extracted_at") < timestamp_ntz_literal(cutoff)
    for batch in (extracts.where(before_cutoff), extracts.where(~before_cutoff)):
        EXTRACT_HISTORY.merge(store, batch, "extracted_at")
    return EXTRACT_HISTORY.read(store.view())


def _extracted_lines(
    staging: Staging, received_before: date | None = None
) -> DataFrame:
    """Build the line fact from order extracts, optionally only those received before a date."""
    extracts = staging.extracts
    if received_before:
        extracts = extracts.where(
            F.col("received_at") < timestamp_ntz_literal(received_before)
        )
    return facts.fct_order_items(
        staging.lines,
        staging.products,
        staging.translations,
        extracted_orders(extracts),
        keep_unknown_orders=False,
    )


def _replay_line_loads(
    staging: Staging, cutoffs: Sequence[date], current_lines: DataFrame
) -> TableStore:
    """Incrementally load a new store with the lines as of each cutoff, then `current_lines`."""
    store = TableStore.scratch(staging.spark)
    for cutoff in cutoffs:
        lines = _extracted_lines(staging, cutoff)
        incremental.load_increment(store, LINE_FACT, lines, incremental.LINE_KEY)
    incremental.load_increment(store, LINE_FACT, current_lines, incremental.LINE_KEY)
    return store


def fct_order_items_incremental(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = HALF_YEARS
) -> DataFrame:
    """Load the line fact incrementally at each cutoff, then with current data, and return it."""
    staging = Staging.open(spark, data_dir)
    return _replay_line_loads(staging, cutoffs, _extracted_lines(staging)).read(
        LINE_FACT
    )


def fct_order_items_late_repair(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = HALF_YEARS
) -> DataFrame:
    """Load the line fact incrementally, then repair and report partitions with missing lines."""
    staging = Staging.open(spark, data_dir)
    # Materialize once: the final load, the comparison and the rewrite all read these rows.
    expected_lines = materialize(_extracted_lines(staging), "lines")
    store = _replay_line_loads(staging, cutoffs, expected_lines)
    return incremental.repair_line_fact(store, expected_lines)


def fct_orders_review_merge(
    spark: SparkSession, data_dir: str, cutoff: date = YEAR_END
) -> DataFrame:
    """Write order review scores as of `cutoff`, merge in the rest, and report the changes."""
    staging = Staging.open(spark, data_dir)
    store = TableStore.scratch(spark)
    orders = with_order_date(staging.orders)
    reviews = staging.reviews
    placed, answered = (
        (F.col(ts_column) < timestamp_ntz_literal(cutoff)).eqNullSafe(True)
        for ts_column in ("purchased_at", "review_answered_at")
    )
    initial, new = (
        orders.where(c).select("order_id", "order_date") for c in (placed, ~placed)
    )
    incremental.merge_into_order_fact(store, initial, reviews.where(answered))
    before = store.view()
    incremental.merge_into_order_fact(store, new, reviews.where(~answered))
    return incremental.score_changes(before, store.view())
