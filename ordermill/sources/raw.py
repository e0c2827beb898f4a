"""Raw table sources. A source maps a raw table name to a DataFrame."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermill.sources.schemas import raw_schema
from ordermill.sources.store import StoreView, Table, TableStore

type RawSource = Callable[[str], DataFrame]


def parquet_source(spark: SparkSession, folder: str) -> RawSource:
    """Read each table from `<folder>/<table>.parquet`, which may be a file or a directory."""

    def read_table(table_name: str) -> DataFrame:
        return spark.read.schema(raw_schema(table_name)).parquet(
            f"{folder}/{table_name}.parquet"
        )

    return read_table


@dataclass(frozen=True)
class LandedSource:
    """A source backed by the raw layer. Reading a table that was never landed raises an error.

    If `after` is set, tables partitioned by load date return only the later partitions.
    """

    landed: StoreView
    after: date | None = None

    def __call__(self, name: str) -> DataFrame:
        table = Table(name)
        if self.after is None:
            return self.landed.read(table)
        return self.landed.read(
            table, [day for day in self.landed.days(table) if day > self.after]
        )


def open_source(spark: SparkSession, location: str) -> RawSource:
    """Read from the raw layer if `location` is a warehouse, else from its Parquet tables."""
    raw_view = TableStore(spark, f"{location}/raw").view()
    return (
        LandedSource(raw_view) if raw_view.tables() else parquet_source(spark, location)
    )
