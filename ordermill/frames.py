"""Common DataFrame utilities."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so it has size statistics and needs no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_distinct_dates(rows: DataFrame, column: str) -> set[date | None]:
    """Collect a column's distinct dates to the driver, which is safe given the low cardinality."""
    return {day for (day,) in rows.select(column).distinct().collect()}


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate a DataFrame's input size in bytes from plan statistics, without running a job."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a `with` block, keeping lineage to recompute lost partitions."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
