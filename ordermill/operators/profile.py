"""Exact column statistics for multiple tables, computed in one scan per table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.frames import create_local_dataframe, union_all


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows, nulls, distinct values and characters of every column.

    Values are compared as strings. They are partially aggregated within each task, so the one
    large shuffle has no hot keys; it carries a column index instead of table and column names.
    """
    columns = [(table, name) for table, df in tables.items() for name in df.columns]

    def unpivot(table: str, df: DataFrame) -> DataFrame:
        stack_args = (
            f"{columns.index((table, name))}, string(`{name}`)" for name in df.columns
        )
        return df.selectExpr(
            f"stack({len(df.columns)}, {', '.join(stack_args)}) AS (number, value)"
        )

    stats = (
        union_all(unpivot(table, df) for table, df in tables.items())
        .groupBy("number", "value")
        .count()
        .groupBy("number")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(if(value IS NULL, count, 0)) AS null_count"),
            F.expr("count(value) AS distinct_count"),
            F.expr("sum(count * length(value)) AS total_chars"),
        )
    )
    column_lookup = create_local_dataframe(
        stats.sparkSession,
        [(index, *column) for index, column in enumerate(columns)],
        "number int, table_name string, column_name string",
    )
    return column_lookup.join(stats, "number", "left").drop("number").fillna(0)
