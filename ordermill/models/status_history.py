"""SCD Type 2 history of order statuses."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.models.staging import Staging
from ordermill.operators.history import HistoryTable
from ordermill.sources.warehouse import Warehouse

# History from daily snapshots of the landed orders, effective at the end of each run's logical day.
ORDER_STATUS_SNAPSHOT = HistoryTable(
    "order_status_snapshot",
    key="order_id",
    tracked=("order_status",),
    payload=("purchased_at",),
)

# History from the nightly extracts, effective at extraction time. Used by the status reports.
EXTRACT_HISTORY = replace(ORDER_STATUS_SNAPSHOT, name="order_extract_history")


def status_versions(extracts: DataFrame) -> DataFrame:
    """Return the validity intervals of each order's statuses, treating each extract as one run."""
    return EXTRACT_HISTORY.versions(extracts, "extracted_at")


def read_status_versions(spark: SparkSession, location: str) -> DataFrame:
    """Read the stored extract history if it exists; otherwise derive it from the raw extracts."""
    snapshots = Warehouse(spark, location).snapshots.view()
    if EXTRACT_HISTORY.table in snapshots:
        return EXTRACT_HISTORY.read(snapshots)
    return status_versions(Staging.open(spark, location).extracts)


def extracted_orders(extracts: DataFrame) -> DataFrame:
    """Return the latest purchase time per extracted order, since reissuing an order advances it."""
    return extracts.groupBy("order_id").agg(F.max("purchased_at").alias("purchased_at"))
