"""Incremental table updates by key or date, rewriting only the affected partitions."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.frames import collect_distinct_dates
from ordermill.operators.joins import lookup_join, filter_by_batch_keys
from ordermill.sources.store import Days, StoreView, Table, Transaction


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order_cols` (nulls lowest), using map-side aggregation."""
    other_cols = [name for name in df.columns if name not in (*key_cols, *order_cols)]
    latest = df.groupBy(*key_cols).agg(
        F.max(F.struct(*order_cols, *other_cols)).alias("_winner")
    )
    return latest.select(
        *(name if name in key_cols else f"_winner.{name}" for name in df.columns)
    )


def stored_days(
    stored: StoreView, table: Table, days: Days, like: DataFrame
) -> DataFrame:
    """Read date partitions; a missing table yields an empty DataFrame with the schema of `like`."""
    return stored.read(table, days) if table in stored else like.limit(0)


def find_partitions_with_keys(
    stored: StoreView, table: Table, batch: DataFrame, key_cols: Sequence[str]
) -> set[date | None]:
    """Return the partition dates containing keys in `batch`, using a scan with no full shuffle."""
    stored_keys = stored.read(table).select(*key_cols, table.partition_by)
    return collect_distinct_dates(
        filter_by_batch_keys(batch, stored_keys, key_cols), table.partition_by
    )


def merge_by_key(
    transaction: Transaction,
    table: Table,
    updates: DataFrame,
    key_cols: Sequence[str],
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Rewrite the partitions containing keys in `updates` by applying `merge_fn` to their rows.

    `merge_fn` must return those rows merged with `updates`; output rows for other partitions are
    appended. A missing table is created from `updates`. Cache `updates` if it is expensive to
    compute, as it is read more than once.
    """
    if table not in transaction:
        transaction.replace(table, updates)
    elif table.partition_by is None:
        transaction.replace(table, merge_fn(transaction.read(table)))
    else:
        days = find_partitions_with_keys(transaction, table, updates, key_cols)
        transaction.replace_days(table, merge_fn(transaction.read(table, days)), days)


def upsert(
    transaction: Transaction, table: Table, updates: DataFrame, key_cols: Sequence[str]
) -> None:
    """Delete stored rows whose key is in `updates`, then insert `updates` without deduplicating."""

    def apply_updates(stored: DataFrame) -> DataFrame:
        unmatched = lookup_join(
            stored, updates.select(*key_cols).distinct(), key_cols, "left_anti"
        )
        return unmatched.select(*stored.columns).unionByName(
            updates, allowMissingColumns=True
        )

    merge_by_key(transaction, table, updates, key_cols, apply_updates)


def add_to_running_totals(
    stored: StoreView, table: Table, increments: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return a table's running totals plus `increments`. All non-key columns must be additive."""
    combined = increments
    if table in stored:
        combined = combined.unionByName(stored.read(table).select(*increments.columns))
    sums = [
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in increments.schema
        if field.name not in key_cols
    ]
    return combined.groupBy(*key_cols).agg(*sums)


def find_mismatched_days(
    left: DataFrame, right: DataFrame, date_col: str
) -> set[date | None]:
    """Return the dates on which two tables differ in row values or duplicate counts.

    Each side is aggregated to a row count and a sum of 64-bit row hashes per date, so only the
    aggregates are shuffled. A hash collision hides a mismatch in about 1 in 10^19 comparisons.
    """
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = F.xxhash64(*right.columns, *(F.isnull(name) for name in right.columns))

    def compute_signed_hashes(df: DataFrame, sign: int) -> DataFrame:
        return df.select(
            date_col,
            F.lit(sign).alias("sign"),
            row_hash.cast("decimal(20,0)").alias("hash"),
        )

    comparison = (
        compute_signed_hashes(left, 1)
        .unionByName(compute_signed_hashes(right, -1))
        .groupBy(date_col)
        .agg(F.expr("sum(sign) <> 0 OR sum(if(sign > 0, hash, -hash)) <> 0 AS differs"))
    )
    return {row[date_col] for row in comparison.where("differs").collect()}
