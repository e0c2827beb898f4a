"""Point-in-time lookups: forward fill and as-of joins."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.operators.joins import lookup_join


def forward_fill(dates: DataFrame, values: DataFrame, date_col: str) -> DataFrame:
    """Return the latest row of `values` on or before each date, preserving null fields.

    Both DataFrames must have at most one row per `date_col` value, so the window is bounded by the
    number of dates regardless of data volume. Dates before the first value are dropped.
    """
    value_cols = [name for name in values.columns if name != date_col]
    timeline = dates.select(date_col, F.lit(True).alias("_wanted")).unionByName(
        values.select(
            date_col,
            F.lit(False).alias("_wanted"),
            F.struct(*value_cols).alias("_value"),
        ),
        allowMissingColumns=True,
    )
    window = Window.orderBy(date_col, "_wanted").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        timeline.withColumn("_value", F.last("_value", True).over(window))
        .where("_wanted AND _value IS NOT NULL")
        .select(date_col, "_value.*")
    )


def asof_join(events: DataFrame, versions: DataFrame, key: str, at: str) -> DataFrame:
    """Join each event to the version of its key that was valid at the timestamp in column `at`.

    A version is valid over [`valid_from`, `valid_to`); `valid_to` is null for the open version.
    All events are kept. Those with a null key, a null timestamp or no matching version get nulls.

    Closed versions are joined on key and month, so each event is compared with only one month of
    its key's history. Open versions have no end month and are joined separately.
    """
    version = F.struct(*(name for name in versions.columns if name != key))
    open_versions = versions.where("valid_to IS NULL").select(
        key, version.alias("_open")
    )
    months = F.sequence(_month_number("valid_from"), _month_number("valid_to"))
    closed_versions = versions.where("valid_to IS NOT NULL").select(
        F.col(key).alias("_key"),
        F.explode(months).alias("_month"),
        version.alias("_closed"),
    )
    join_condition = (F.col("_month") == _month_number(at)) & F.expr(
        f"_key = {key} AND _closed.valid_from <= {at} AND {at} < _closed.valid_to"
    )
    return (
        lookup_join(
            events.join(closed_versions, join_condition, "left"),
            open_versions,
            key,
            "left",
        )
        .withColumn(
            "_in_force", F.expr(f"if(_open.valid_from <= {at}, _open, _closed)")
        )
        .select(*events.columns, "_in_force.*")
    )


def _month_number(timestamp_col: str) -> Column:
    return F.expr(f"year({timestamp_col}) * 12 + month({timestamp_col})")
