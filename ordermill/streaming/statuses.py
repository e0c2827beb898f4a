"""Track order statuses from a stream of late, duplicate or out-of-order extract rows."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ordermill.frames import cached, collect_distinct_dates, create_local_dataframe
from ordermill.functions.times import day_of
from ordermill.models.staging import stage_extracts
from ordermill.operators.merge import add_to_running_totals, latest_per_key, stored_days
from ordermill.session import run_together
from ordermill.sources.store import StoreView, Table, TableStore, Transaction
from ordermill.streaming.runner import build_batch_writer

# Orders reach a final status within weeks, so partitioning by the last extract date limits
# rewrites to recent partitions.
CURRENT_STATUS = Table("current_order_status", partition_by="extract_date")
LAST_REPORTED = Table("last_reported_status", partition_by="extract_date")

STATUS_CHANGES = Table("order_status_changes")
DAILY_STATUS_COUNTS = Table("daily_status_counts")
COUNTED_OBSERVATIONS = Table("counted_observations", partition_by="extract_date")
TOO_LATE_EXTRACTS = Table("too_late_extracts")

# Rows received more than this many hours after extraction are excluded from the counts.
LATENESS_LIMIT_HOURS = 72


def track_current_status(arrivals: DataFrame, store: TableStore) -> DataStreamWriter:
    """Upsert each order's latest extracted status, regardless of arrival order or duplicates.

    Per-order state lives in Spark's state store, so a batch reads only the partitions it updates.
    """
    orders = (
        stage_extracts(arrivals)
        .groupBy("order_id")
        .agg(
            F.expr("max(struct(extracted_at, order_status, purchased_at)) AS latest"),
            F.min("extracted_at").alias("first_extracted_at"),
            _extract_days(),
        )
    )

    def process_batch(transaction: Transaction, batch: DataFrame) -> None:
        with cached(batch) as updates:
            days = _collect_extract_days(updates)
            existing = stored_days(
                transaction, CURRENT_STATUS, days, _current_rows(updates)
            )
            merged = existing.join(updates, "order_id", "left_anti").unionByName(
                _current_rows(updates)
            )
            transaction.replace_days(CURRENT_STATUS, merged, days)

    return build_batch_writer(
        orders, store, "current_status", process_batch
    ).outputMode("update")


def _current_rows(orders: DataFrame) -> DataFrame:
    return orders.select(
        "order_id",
        "latest.order_status",
        "latest.purchased_at",
        "first_extracted_at",
        F.col("latest.extracted_at").alias("last_extracted_at"),
        day_of("latest.extracted_at").alias("extract_date"),
    )


def _extract_days() -> Column:
    """Aggregate an order's extract dates, the only partitions that can hold its stored row."""
    return F.collect_set(day_of("extracted_at")).alias("extract_days")


def _collect_extract_days(orders: DataFrame) -> set[date]:
    return collect_distinct_dates(
        orders.select(F.explode("extract_days").alias("day")), "day"
    )


def current_statuses(store_view: StoreView) -> DataFrame:
    """Read each order's current status with its first and last extract timestamps."""
    return store_view.read(CURRENT_STATUS).drop(CURRENT_STATUS.partition_by)


def emit_status_changes(arrivals: DataFrame, store: TableStore) -> DataStreamWriter:
    """Append an event to the change log whenever a newer extract changes an order's status.

    Batches must be processed in the order their rows were received. Each order's last status is
    stored with the events. Spark's state store tracks which date partitions may hold it, so only
    those are read.
    """
    # Spark cannot push column pruning from the batch function down to the stream.
    extracts = stage_extracts(arrivals).drop("purchased_at")
    order_partitions = extracts.groupBy("order_id").agg(_extract_days())

    def process_batch(transaction: Transaction, batch: DataFrame) -> None:
        with cached(batch):
            write_changes(
                transaction,
                batch.where("extract_days IS NULL"),
                _collect_extract_days(batch),
            )

    def write_changes(
        transaction: Transaction, new_extracts: DataFrame, days: set[date]
    ) -> None:
        timeline = _deduplicate_extracts(new_extracts).withColumn(
            "reported", F.lit(None).cast("int")
        )
        if LAST_REPORTED in transaction:
            last_reported = transaction.read(LAST_REPORTED, days)
        else:
            last_reported = create_local_dataframe(store.spark, [], timeline.schema)
        # Keep `last_reported` on the left: a union runs in its left input's session. A stateful
        # stream's session has AQE disabled, so every task would write a file per date partition.
        timeline = last_reported.unionByName(timeline, allowMissingColumns=True)

        with cached(_number_status_changes(timeline)) as numbered:
            events = numbered.where("is_change").selectExpr(
                "order_id",
                "change_number",
                "extracted_at AS changed_at",
                "received_at",
                "old_status",
                "order_status AS new_status",
            )
            latest = numbered.where("is_latest").select(
                "order_id",
                "extracted_at",
                "order_status",
                F.col("change_number").alias("reported"),
                day_of("extracted_at").alias("extract_date"),
            )
            # Write sequentially: concurrent writes would both miss the cache and compute it twice.
            transaction.append(STATUS_CHANGES, events)
            transaction.replace_days(LAST_REPORTED, latest, days)

    combined = extracts.unionByName(order_partitions, allowMissingColumns=True)
    return build_batch_writer(
        combined, store, "status_changes", process_batch
    ).outputMode("update")


def _deduplicate_extracts(extracts: DataFrame) -> DataFrame:
    """Keep the first row received per order and extract; later arrivals are already stale.

    Each order has at most one row per extract in the result, however often it was resent.
    """
    candidates = extracts.selectExpr(
        "order_id",
        "extracted_at",
        "received_at",
        "order_status",
        "extracted_at - received_at AS promptness",
    )
    first_received = latest_per_key(
        candidates, ["order_id", "extracted_at"], ["promptness", "order_status"]
    )
    return first_received.drop("promptness")


def _number_status_changes(timeline: DataFrame) -> DataFrame:
    """Drop each order's stale rows, then flag and number its status changes.

    A row from `LAST_REPORTED` has a null `received_at`, so it sorts first. Its `reported` column
    holds the number of changes already emitted.
    """
    arrival_window = Window.partitionBy("order_id").orderBy(
        "received_at", "extracted_at"
    )
    preceding_window = arrival_window.rowsBetween(Window.unboundedPreceding, -1)
    status = F.struct("order_status")
    status_changed = ~status.eqNullSafe(F.lag(status).over(arrival_window))
    return (
        timeline.withColumn(
            "newest_before", F.max("extracted_at").over(preceding_window)
        )
        .where("newest_before IS NULL OR extracted_at > newest_before")
        .withColumns(
            {
                "old_status": F.lag("order_status").over(arrival_window),
                "is_change": F.isnull("reported") & status_changed,
                "is_latest": F.lead("extracted_at").over(arrival_window).isNull(),
            }
        )
        .withColumn(
            "change_number",
            F.expr("sum(coalesce(reported, int(is_change)))")
            .over(arrival_window)
            .cast("int"),
        )
    )


def count_daily_statuses(arrivals: DataFrame, store: TableStore) -> DataStreamWriter:
    """Count distinct observations by extract date and status, and quarantine too-late rows.

    Counted observations are partitioned by extract date, and each batch is deduplicated against
    only its own dates. Unlike a watermark, this never drops an on-time row, however late its file
    is ingested.
    """
    too_late = F.expr(
        f"received_at - extracted_at > INTERVAL {LATENESS_LIMIT_HOURS} HOURS"
    )
    key_columns = ["extract_date", "order_status"]

    def process_batch(transaction: Transaction, extracts: DataFrame) -> None:
        # A struct join key is null-safe, so observations with a null status still match.
        observations = extracts.where(~too_late).select(
            F.struct("order_id", "extracted_at", "order_status").alias("observation"),
            day_of("extracted_at").alias("extract_date"),
        )
        days = collect_distinct_dates(observations, "extract_date")
        counted = stored_days(transaction, COUNTED_OBSERVATIONS, days, observations)
        with cached(
            observations.distinct().join(counted, "observation", "left_anti")
        ) as new_observations:
            increments = new_observations.groupBy(
                "extract_date", "observation.order_status"
            ).agg(F.count("*").alias("observations"))
            counts = add_to_running_totals(
                transaction, DAILY_STATUS_COUNTS, increments, key_columns
            )
            quarantined = extracts.where(~too_late.eqNullSafe(False))
            run_together(
                store.spark,
                lambda: transaction.append(COUNTED_OBSERVATIONS, new_observations),
                lambda: transaction.replace(DAILY_STATUS_COUNTS, counts),
                lambda: transaction.append(TOO_LATE_EXTRACTS, quarantined),
            )

    return build_batch_writer(
        stage_extracts(arrivals), store, "daily_status_counts", process_batch
    )
