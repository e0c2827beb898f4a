"""Skew-resistant running totals, previous values and ranks within groups of any size.

A window function sends a whole group to one task. Here the rows are first range-partitioned into
evenly sized slices, so a large group spans many of them. The window runs within each slice, and
per-slice aggregates carry the group's state over to the next.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.operators.joins import lookup_join
from ordermill.sources.scratch import materialize

_PARTITION_COLUMNS = ("_slice", "_group")


def scan_in_order(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    *,
    totals: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running totals and previous values within each group, sorted ascending by `order`.

    `totals` maps an output column to the column to sum, up to and including the current row; that
    column must not be null. `previous` maps an output column to the column whose last non-null
    value before the current row it takes. Rows that tie on `order` share a slice, so `order`
    should be unique within a group. Null group keys form their own group.
    """
    totals, previous = totals or {}, previous or {}
    # Range boundaries are sampled, so materialize the slices to keep both passes consistent.
    sliced = materialize(
        df.repartitionByRange(*group, *order).withColumn(
            "_slice", F.spark_partition_id()
        ),
        "slices",
    ).withColumn("_group", F.struct(*group))

    # Safe to broadcast: the carryover state has at most two rows per slice.
    carryover = F.broadcast(_compute_carryover_state(sliced, order, totals, previous))
    slice_window = Window.partitionBy(*_PARTITION_COLUMNS).orderBy(*order)
    cumulative = slice_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    preceding = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    return sliced.join(carryover, list(_PARTITION_COLUMNS), "left").select(
        *df.columns,
        *(
            (
                F.sum(source).over(cumulative)
                + F.coalesce(f"_carried_{name}", F.lit(0))
            ).alias(name)
            for name, source in totals.items()
        ),
        *(
            F.coalesce(F.last(source, True).over(preceding), f"_carried_{name}").alias(
                name
            )
            for name, source in previous.items()
        ),
    )


def _compute_carryover_state(
    sliced: DataFrame,
    order: Sequence[str],
    totals: Mapping[str, str],
    previous: Mapping[str, str],
) -> DataFrame:
    """Aggregate the state from preceding slices for the first and last group of each slice."""
    boundary_groups = (
        sliced.groupBy("_slice")
        .agg(F.array(F.min("_group"), F.max("_group")).alias("_edges"))
        .select("_slice", F.explode("_edges").alias("_group"))
    )

    def last_non_null(source: str) -> Column:
        return F.max_by(source, F.when(F.isnotnull(source), F.struct(*order)))

    summaries = (
        sliced.join(F.broadcast(boundary_groups), list(_PARTITION_COLUMNS), "left_semi")
        .groupBy(*_PARTITION_COLUMNS)
        .agg(
            *(F.sum(source).alias(name) for name, source in totals.items()),
            *(last_non_null(source).alias(name) for name, source in previous.items()),
        )
    )
    preceding = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return summaries.select(
        *_PARTITION_COLUMNS,
        *(F.sum(name).over(preceding).alias(f"_carried_{name}") for name in totals),
        *(
            F.last(name, True).over(preceding).alias(f"_carried_{name}")
            for name in previous
        ),
    )


def rank_descending(
    df: DataFrame, group: Sequence[str], measure: str, name: str
) -> DataFrame:
    """Add a rank: one plus the number of rows in the group with a higher, non-null `measure`."""
    counts = df.groupBy(*group, (-F.col(measure)).alias("_level")).agg(
        F.count("*").alias("_ties")
    )
    ranks = scan_in_order(
        counts, group, ["_level"], totals={"_reached": "_ties"}
    ).select(*group, "_level", F.expr("_reached - _ties + 1").alias(name))
    with_sort_key = df.withColumn("_level", -F.col(measure))
    return lookup_join(with_sort_key, ranks, [*group, "_level"]).select(
        *df.columns, name
    )


def top_n_rows(df: DataFrame, n: int, *order: Column) -> DataFrame:
    """Return the top `n` rows, numbered by `position`. Each task emits only its local top `n`."""
    position = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(n).select(position.alias("position"), "*")
