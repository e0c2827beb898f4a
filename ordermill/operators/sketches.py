"""Single-pass approximate aggregations that shuffle only small, mergeable sketches."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2^14 HyperLogLog buckets give a relative standard error of 0.8%.
_LOG2_BUCKETS = 14

# A frequent-items sketch of this size has a count error below 0.04% of the total count.
_TRACKED_VALUES = 10_000


def distinct_sketch(column: Column | str) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch."""
    return F.hll_sketch_agg(column, _LOG2_BUCKETS)


def distinct_estimates(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Return the row count, non-null count and approximate distinct count of each named column."""
    stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count(col).alias("non_null_count"),
            F.least(F.hll_sketch_estimate(distinct_sketch(col)), F.count(col)).alias(
                "approx_distinct"
            ),
        )
        for name, col in columns.items()
    ]
    return df.agg(F.array(*stats).alias("figures")).select(F.inline("figures"))


def frequent_values(
    df: DataFrame, columns: Mapping[str, Column], min_share: float
) -> DataFrame:
    """List the values estimated to make up `min_share` or more of a column's non-null values."""
    # No more than 1 / min_share values can qualify; the margin allows for overestimates.
    if min_share < 2 / _TRACKED_VALUES:
        raise ValueError(
            f"the sketch cannot list every value under {2 / _TRACKED_VALUES:.2%}"
        )
    top_k = int(2 / min_share)
    stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(col).alias("total_rows"),
            F.call_function(
                "approx_top_k", col, F.lit(top_k), F.lit(_TRACKED_VALUES)
            ).alias("frequent"),
        )
        for name, col in columns.items()
    ]
    return (
        df.agg(F.array(*stats).alias("figures"))
        .select(F.inline("figures"))
        .select(
            "column_name",
            F.inline("frequent").alias("key_value", "approx_rows"),
            "total_rows",
        )
        .where(
            F.isnotnull("key_value")
            & (F.col("approx_rows") >= min_share * F.col("total_rows"))
        )
    )
