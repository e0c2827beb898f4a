"""Data quality check definitions and single-scan evaluation of each model's checks."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.frames import create_local_dataframe, union_all
from ordermill.operators.joins import lookup_join

# An inclusive bound, or None if unbounded.
type Bound = float | None

PASS, WARN, FAIL = "pass", "warn", "fail"
RESULT_SCHEMA = "model string, column_name string, check_name string, failures bigint, status string"
_LISTED_SCHEMA = (
    "model string, column_name string, check_name string, "
    "tally string, figure string, bounds array<double>, tolerance int"
)


@dataclass(frozen=True)
class Check:
    """A data quality assertion on one column of a model.

    `tallied` returns the value to aggregate for each row, or null to skip the row. `figure` names
    the metric computed from those values. The metric is the failure count unless `bounds` is set,
    in which case an out-of-bounds metric counts as one failure. `parent` is the (model, column)
    that a foreign key references. `find` returns the failing rows, values or metric, given the
    model's DataFrame and that of the parent model, if any.
    """

    name: str
    column: str
    tallied: Callable[[Column], Column]
    figure: str
    find: Callable[..., DataFrame]
    bounds: tuple[Bound, Bound] | None = None
    parent: tuple[str, str] | None = None
    condition: str = "true"
    tolerance: int = 0

    @property
    def needs(self) -> tuple[str, ...]:
        """The other models that the check depends on."""
        return self.parent[:1] if self.parent else ()

    def where(self, condition: str) -> "Check":
        """Check only the rows that meet a SQL condition."""
        return replace(self, condition=condition)

    def warning_up_to(self, tolerance: int) -> "Check":
        """Warn instead of failing when there are at most `tolerance` failures."""
        return replace(self, tolerance=tolerance)

    def offenders(self, rows: DataFrame, *dependencies: DataFrame) -> DataFrame:
        """Return the rows, values or metric that fail the check."""
        return self.find(rows.where(self.condition), *dependencies)


type Suite = Mapping[str, Sequence[Check]]


def outside(value: Column, low: Bound, high: Bound) -> Column:
    """Return whether a value is outside the inclusive bounds."""
    is_below = F.lit(False) if low is None else value < low
    is_above = F.lit(False) if high is None else value > high
    return is_below | is_above


def is_malformed(value: Column, pattern: str) -> Column:
    """Return whether a string fails a full regex match. A trailing newline is not ignored."""
    return ~value.rlike(rf"\A(?:{pattern})\z")


def is_null_or_not_in(value: Column, allowed: Collection) -> Column:
    """Return whether a value is null or not in the allowed set."""
    return value.isNull() | ~value.isin(*allowed)


def get_check_status(failures: Column, tolerance: Column | int = 0) -> Column:
    """Map a failure count to a pass, warn or fail status."""
    return F.when(failures == 0, PASS).when(failures <= tolerance, WARN).otherwise(FAIL)


def row_check(name: str, column: str, is_invalid: Callable[[Column], Column]) -> Check:
    """Count the rows whose value matches the `is_invalid` predicate."""

    def find_failures(rows: DataFrame) -> DataFrame:
        return rows.where(is_invalid(F.col(column)))

    return Check(
        name,
        column,
        lambda value: F.when(is_invalid(value), ""),
        "row_count",
        find_failures,
    )


def _identity(value: Column) -> Column:
    return value


def _metric_out_of_bounds(
    figure: str, low: Bound, high: Bound, rows: DataFrame
) -> DataFrame:
    """Return a SQL aggregate as one row if it is out of bounds. A null metric passes."""
    return rows.selectExpr(f"{figure} AS figure").where(
        outside(F.col("figure"), low, high)
    )


def _value_counts(rows: DataFrame, column: str) -> DataFrame:
    return (
        rows.where(F.isnotnull(column))
        .groupBy(column)
        .agg(F.count("*").alias("row_count"))
    )


def not_null(column: str) -> Check:
    """Count the rows with a null value."""
    return row_check("not_null", column, F.isnull)


def between(column: str, low: Bound, high: Bound) -> Check:
    """Count the rows outside inclusive bounds. Nulls pass."""
    return row_check("between", column, lambda value: outside(value, low, high))


def in_set(column: str, allowed: Collection) -> Check:
    """Count the rows whose value is not allowed. Nulls fail."""
    return row_check("in_set", column, lambda value: is_null_or_not_in(value, allowed))


def regex(column: str, pattern: str) -> Check:
    """Count the rows whose value does not fully match the pattern. Nulls pass."""
    return row_check("regex", column, lambda value: is_malformed(value, pattern))


def unique(column: str) -> Check:
    """Count the values that occur more than once. Nulls pass."""

    def find_failures(rows: DataFrame) -> DataFrame:
        return _value_counts(rows, column).where("row_count > 1")

    return Check("unique", column, _identity, "repeated_values", find_failures)


def accepted_values(column: str, allowed: Collection) -> Check:
    """Count the distinct values that are not allowed. Nulls pass."""

    def find_failures(rows: DataFrame) -> DataFrame:
        return _value_counts(rows.where(~F.col(column).isin(*allowed)), column)

    def nullify_accepted(value: Column) -> Column:
        return F.when(~value.isin(*allowed), value)

    return Check(
        "accepted_values", column, nullify_accepted, "distinct_values", find_failures
    )


def relationships(column: str, parent: str, parent_column: str) -> Check:
    """Count the rows whose foreign key has no match in the parent model. Nulls pass."""

    def find_failures(rows: DataFrame, parent_df: DataFrame) -> DataFrame:
        parent_keys_df = parent_df.select(F.col(parent_column).alias(column)).distinct()
        return lookup_join(
            rows.where(F.isnotnull(column)), parent_keys_df, column, "left_anti"
        )

    return Check(
        "relationships",
        column,
        _identity,
        "orphans",
        find_failures,
        parent=(parent, parent_column),
    )


def unique_proportion(column: str, low: Bound, high: Bound) -> Check:
    """Report one failure if the ratio of distinct to non-null values is out of bounds."""
    metric_sql = f"try_divide(count(DISTINCT {column}), count({column}))"
    find_failures = partial(_metric_out_of_bounds, metric_sql, low, high)
    return Check(
        "unique_proportion",
        column,
        _identity,
        "distinct_share",
        find_failures,
        (low, high),
    )


def mean(column: str, low: Bound, high: Bound) -> Check:
    """Report one failure if the mean of the non-null values is out of bounds."""
    find_failures = partial(_metric_out_of_bounds, f"avg({column})", low, high)
    return Check("mean", column, _identity, "mean", find_failures, (low, high))


def row_count(low: int | None, high: int | None = None) -> Check:
    """Report one failure if the row count is out of bounds."""
    find_failures = partial(_metric_out_of_bounds, "count(*)", low, high)
    return Check(
        "row_count", "*", lambda _: F.lit(""), "row_count", find_failures, (low, high)
    )


def evaluate(suite: Suite, rows_of: Callable[[str], DataFrame]) -> DataFrame:
    """Return the failure count and status of every check in a suite, including passing checks.

    Each model is scanned once, and all value counts are computed in one shuffle. Checks on the
    same values share an aggregation, and row-level checks shuffle only partial counts.
    """
    rows_of = cache(rows_of)
    agg_ids: dict[tuple, str] = {}
    scan_exprs: dict[tuple[str, bool], dict[str, Column]] = {}
    check_records, mean_agg_ids = [], []
    for model, checks in suite.items():
        for check in checks:
            agg_key = (
                model,
                check.column,
                check.tallied,
                check.condition,
                check.parent,
            )
            agg_id = agg_ids.setdefault(agg_key, f"t{len(agg_ids)}")
            value = F.when(F.expr(check.condition), check.tallied(F.col(check.column)))
            scan_exprs.setdefault((model, False), {})[agg_id] = value
            if check.parent:
                scan_exprs.setdefault((check.parent[0], True), {})[agg_id] = F.col(
                    check.parent[1]
                )
            if check.figure == "mean":
                mean_agg_ids.append(agg_id)
            criteria = (agg_id, check.figure, check.bounds, check.tolerance)
            check_records.append((model, check.column, check.name, *criteria))

    unpivoted_df = union_all(
        _unpivot_values(rows_of(model), exprs, is_parent)
        for (model, is_parent), exprs in scan_exprs.items()
    )
    metric = F.expr(
        "if(figure = 'row_count', coalesce(figures[figure], 0), figures[figure])"
    )
    is_out_of_bounds = outside(metric, F.col("bounds")[0], F.col("bounds")[1])
    failures = F.when(F.isnull("bounds"), metric).otherwise(
        is_out_of_bounds.cast("int")
    )
    return (
        create_local_dataframe(unpivoted_df.sparkSession, check_records, _LISTED_SCHEMA)
        .coalesce(1)
        .join(
            F.broadcast(_aggregate_metrics(unpivoted_df, mean_agg_ids)), "tally", "left"
        )
        .withColumn("failures", F.coalesce(failures, F.lit(0)).cast("long"))
        .withColumn("status", get_check_status(F.col("failures"), F.col("tolerance")))
        .select("model", "column_name", "check_name", "failures", "status")
    )


def _unpivot_values(
    rows: DataFrame, exprs: Mapping[str, Column], is_parent: bool
) -> DataFrame:
    """Unpivot the expressions into rows of aggregation ID (`tally`) and non-null `value`."""
    strings_df = rows.select(
        *(value.cast("string").alias(agg_id) for agg_id, value in exprs.items())
    )
    unpivoted_df = strings_df.unpivot([], list(exprs), "tally", "value").where(
        "value IS NOT NULL"
    )
    return unpivoted_df.withColumn("is_parent", F.lit(is_parent))


def _aggregate_metrics(
    unpivoted_df: DataFrame, mean_agg_ids: Collection[str]
) -> DataFrame:
    """Return one row per non-empty aggregation, with a `figures` map of its metrics by name."""
    value_counts_df = unpivoted_df.groupBy("tally", "value").agg(
        F.expr("count_if(NOT is_parent) AS n"),
        F.expr("bool_or(is_parent) AS has_parent"),
    )
    numeric_value = F.when(
        F.col("tally").isin(*mean_agg_ids), F.col("value").cast("double")
    )
    metrics_sql = """map(
        'row_count', sum(n),
        'distinct_values', count(*),
        'repeated_values', count_if(n > 1),
        'orphans', sum(if(has_parent, 0, n)),
        'distinct_share', try_divide(count(*), sum(n)),
        'mean', try_divide(sum(number * n), sum(n))
    ) AS figures"""
    return (
        value_counts_df.withColumn("number", numeric_value)
        .groupBy("tally")
        .agg(F.expr(metrics_sql))
    )
