"""Data quality reports. `data_dir` is a folder of raw Parquet tables or a warehouse root."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.models.intermediate import with_review_score
from ordermill.models.marts import MARTS
from ordermill.models.staging import Staging
from ordermill.models.status_history import read_status_versions
from ordermill.plans.refresh import refresh_marts
from ordermill.quality import audits, screening
from ordermill.quality.checks import evaluate
from ordermill.quality.suites import MARTS_SUITE, STAGING_SUITE
from ordermill.sources.raw import open_source
from ordermill.sources.warehouse import Warehouse


def staging_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null and distinct counts for every typed column of the ten staging models."""
    return screening.staging_profile(Staging.open(spark, data_dir))


def staging_rejects(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine raw values that cannot be parsed as their target type, and count each value."""
    audit_store = Warehouse.open(spark, warehouse_dir).audit
    return screening.quarantine_unreadable(open_source(spark, data_dir), audit_store)


def dq_staging_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure count and status of each of the 25 staging checks."""
    staging = Staging.open(spark, data_dir)
    return evaluate(STAGING_SUITE, lambda model: staging[model])


def dq_marts_suite(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh the star schema and return the failure count and status of each of its 38 checks."""
    marts = refresh_marts(
        Staging.open(spark, data_dir), Warehouse.open(spark, warehouse_dir).marts
    )
    return evaluate(MARTS_SUITE, lambda model: marts.read(MARTS[model].table))


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate keys, distinguishing exact duplicates from conflicting records."""
    return audits.duplicate_keys(open_source(spark, data_dir))


def dq_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List foreign key values with no matching parent row, across all source relationships."""
    return audits.orphan_keys(open_source(spark, data_dir))


def dq_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """List records whose amount, score, delivery days or exchange rate is out of range."""
    return audits.out_of_range(Staging.open(spark, data_dir))


def dq_unaccepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order statuses, payment types and review scores outside their allowed sets."""
    return audits.unaccepted_values(Staging.open(spark, data_dir))


def dq_id_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and malformed identifiers in each ID column of the order tables."""
    return audits.id_format(open_source(spark, data_dir))


def dq_delivered_without_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """List delivered orders with no delivery timestamp, with the check status. Empty on a pass."""
    return audits.delivered_without_date(open_source(spark, data_dir)("raw_orders"))


def dq_review_mean_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's mean review score, failing months outside the expected range."""
    staging = Staging.open(spark, data_dir)
    return audits.review_mean_by_month(
        with_review_score(staging.orders, staging.reviews)
    )


def dq_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders whose payments do not reconcile with their total item price and freight."""
    staging = Staging.open(spark, data_dir)
    return audits.payment_reconciliation(
        staging.orders, staging.lines, staging.payments
    )


def dq_snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders whose status history is missing or does not end in their current status."""
    staging = Staging.open(spark, data_dir)
    return audits.snapshot_drift(staging.orders, read_status_versions(spark, data_dir))


def approx_key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the proportion of distinct values in each key column of the large tables."""
    return screening.key_uniqueness(open_source(spark, data_dir))


def approx_dominant_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys among sellers, products, unique customers and zip code prefixes."""
    return screening.dominant_keys(open_source(spark, data_dir))
