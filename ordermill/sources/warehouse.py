"""Warehouse layout: one table store per layer under a common root folder."""

from pyspark.sql import SparkSession

from ordermill.sources.scratch import scratch_folder
from ordermill.sources.store import TableStore


class Warehouse:
    """The table stores that jobs write to. Staging models are views, so they have no layer."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.raw = TableStore(spark, f"{root}/raw")
        self.marts = TableStore(spark, f"{root}/marts")
        self.snapshots = TableStore(spark, f"{root}/snapshots")
        self.audit = TableStore(spark, f"{root}/audit")

    @property
    def layers(self) -> dict[str, TableStore]:
        """The table stores, keyed by layer name."""
        return {
            name: getattr(self, name) for name in ("raw", "marts", "snapshots", "audit")
        }

    @classmethod
    def open(cls, spark: SparkSession, root: str | None = None) -> "Warehouse":
        """Open the warehouse at `root`, or an empty temporary one deleted on application exit."""
        return cls(spark, root or scratch_folder(spark, "warehouse"))
