"""Raw data profiling: column statistics, unparseable values, and key cardinality and skew."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.frames import union_all
from ordermill.functions.parsing import TEXT, nullify_empty_strings
from ordermill.models.staging import STAGING_MODELS, Field, Staging, get_raw_table_name
from ordermill.operators.profile import column_profile
from ordermill.operators.sketches import distinct_estimates, frequent_values
from ordermill.sources.raw import RawSource
from ordermill.sources.store import Table, TableStore

QUARANTINE = Table("staging_quarantine")

_KEY_COLUMNS = {
    "raw_orders": ("order_id",),
    "raw_customers": ("customer_id", "customer_unique_id"),
    "raw_order_items": ("order_id", "product_id", "seller_id"),
    "raw_order_payments": ("order_id",),
    "raw_order_reviews": ("review_id",),
    "raw_geolocation": ("geolocation_zip_code_prefix",),
}
_SKEW_PRONE_COLUMNS = {
    "raw_order_items": ("seller_id", "product_id"),
    "raw_customers": ("customer_unique_id",),
    "raw_geolocation": ("geolocation_zip_code_prefix",),
}

# A key with 0.5% of the rows is a hot key and one with under 0.25% is not. Using the midpoint as
# the threshold allows for estimation error in both directions.
DOMINANT_SHARE = 0.00375


def staging_profile(staging: Staging) -> DataFrame:
    """Return row, null and distinct counts for each typed staging column, by source column name."""
    model_dfs = {
        model: staging[model].toDF(*(field.source for field in fields))
        for model, fields in STAGING_MODELS.items()
    }
    return column_profile(model_dfs).selectExpr(
        "table_name AS model",
        "column_name AS source_column",
        "row_count",
        "null_count",
        "distinct_count",
    )


def unreadable_values(raw: RawSource) -> DataFrame:
    """Return one row per unparseable value that staging would nullify, with its record as JSON."""

    def build_parse_error(field: Field) -> Column:
        parse_error = F.struct(
            F.lit(field.source).alias("column_name"),
            F.col(field.source).alias("raw_value"),
        )
        return F.when(field.kind.rejects(field.source), parse_error)

    def find_parse_errors(table: str, fields: list[Field]) -> DataFrame:
        error_exprs = [build_parse_error(field) for field in fields]
        invalid_df = raw(table).where(F.isnotnull(F.coalesce(*error_exprs)))
        exploded_errors = F.inline(F.array_compact(F.array(*error_exprs)))
        return invalid_df.select(F.struct("*").alias("record"), exploded_errors).select(
            F.lit(table).alias("table_name"),
            "column_name",
            "raw_value",
            F.to_json("record").alias("record"),
        )

    return union_all(
        find_parse_errors(get_raw_table_name(model), typed_fields)
        for model, fields in STAGING_MODELS.items()
        if (typed_fields := [field for field in fields if field.kind != TEXT])
    )


def quarantine_unreadable(raw: RawSource, store: TableStore) -> DataFrame:
    """Quarantine records with unparseable values and return the row count for each value."""
    quarantined_df = store.replace(QUARANTINE, unreadable_values(raw).hint("rebalance"))
    return quarantined_df.groupBy("table_name", "column_name", "raw_value").agg(
        F.count("*").alias("row_count")
    )


def key_uniqueness(raw: RawSource) -> DataFrame:
    """Estimate the proportion of distinct values in each key column without shuffling the keys."""
    estimates_df = union_all(
        distinct_estimates(raw(table), nullify_empty_strings(columns)).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table, columns in _KEY_COLUMNS.items()
    )
    return estimates_df.withColumn(
        "unique_proportion", F.try_divide("approx_distinct", "non_null_count")
    )


def dominant_keys(raw: RawSource, min_share: float = DOMINANT_SHARE) -> DataFrame:
    """Find hot keys among sellers, products, unique customers and zip code prefixes."""
    return union_all(
        frequent_values(raw(table), nullify_empty_strings(columns), min_share)
        for table, columns in _SKEW_PRONE_COLUMNS.items()
    )
