"""Audit reports that list the keys, values and records that fail data quality checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill import domain
from ordermill.frames import union_all
from ordermill.functions.keys import fingerprint
from ordermill.functions.measures import TOTAL_TYPE, coalesce_zero, sum_amount
from ordermill.functions.parsing import INTEGER, RATE, TEXT, nullify_empty_strings
from ordermill.functions.times import month_of
from ordermill.models.intermediate import with_delivery_timing
from ordermill.models.staging import Staging, stage
from ordermill.quality.checks import (
    FAIL,
    PASS,
    is_malformed,
    is_null_or_not_in,
    outside,
    get_check_status,
)
from ordermill.quality.suites import DELIVERED_HAS_DATE
from ordermill.sources.raw import RawSource
from ordermill.sources.schemas import RAW_COLUMNS
from ordermill.sources.scratch import materialize

# Each table's natural key: an ID column and an optional sequence number column.
_NATURAL_KEYS = {
    "raw_orders": ("order_id", None),
    "raw_customers": ("customer_id", None),
    "raw_products": ("product_id", None),
    "raw_sellers": ("seller_id", None),
    "raw_order_reviews": ("review_id", None),
    "raw_order_items": ("order_id", "order_item_id"),
    "raw_order_payments": ("order_id", "payment_sequential"),
}

# Maps each parent key, as (table, column), to the foreign keys that reference it.
_RELATIONSHIPS = {
    ("raw_customers", "customer_id"): [("raw_orders", "customer_id")],
    ("raw_orders", "order_id"): [
        ("raw_order_items", "order_id"),
        ("raw_order_payments", "order_id"),
        ("raw_order_reviews", "order_id"),
    ],
    ("raw_products", "product_id"): [("raw_order_items", "product_id")],
    ("raw_sellers", "seller_id"): [("raw_order_items", "seller_id")],
    ("raw_category_translation", "product_category_name"): [
        ("raw_products", "product_category_name")
    ],
    ("raw_geolocation", "geolocation_zip_code_prefix"): [
        ("raw_customers", "customer_zip_code_prefix"),
        ("raw_sellers", "seller_zip_code_prefix"),
    ],
}

_ID_COLUMNS = {
    "raw_orders": ("order_id", "customer_id"),
    "raw_order_items": ("order_id", "product_id", "seller_id"),
    "raw_order_payments": ("order_id",),
    "raw_order_reviews": ("review_id", "order_id"),
}


def duplicate_keys(raw: RawSource) -> DataFrame:
    """List duplicate keys with their total and distinct row counts.

    Rows are compared by a hash of their full content to avoid shuffling long comments.
    """

    def select_key_and_hash(
        table: str, id_column: str, sequence_column: str | None
    ) -> DataFrame:
        content_exprs = (
            f"coalesce({name}, '')" for name in RAW_COLUMNS[table] if name != id_column
        )
        sequence_number = (
            INTEGER.read(sequence_column)
            if sequence_column
            else F.lit(None).cast("int")
        )
        df = raw(table).select(
            F.lit(table).alias("table_name"),
            TEXT.read(id_column).alias("key_id"),
            sequence_number.alias("key_number"),
            *fingerprint(*map(F.expr, content_exprs)),
        )
        return df.dropna(
            subset=["key_id", "key_number"] if sequence_column else ["key_id"]
        )

    hashed_df = union_all(
        select_key_and_hash(table, *columns) for table, columns in _NATURAL_KEYS.items()
    )
    return (
        hashed_df.groupBy(*hashed_df.columns)
        .count()
        .groupBy("table_name", "key_id", "key_number")
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("distinct_rows"))
        .where("row_count > 1")
    )


def orphan_keys(raw: RawSource) -> DataFrame:
    """List foreign key values with no matching parent row, across all relationships.

    A parent and its children are aggregated together by key, which takes one shuffle without skew.
    """

    def find_orphans(
        parent: tuple[str, str], children: list[tuple[str, str]]
    ) -> DataFrame:
        sides = dict(enumerate([parent, *children]))
        keys_df = union_all(
            raw(table).selectExpr(f"{column} AS orphan_value", f"{side} AS side")
            for side, (table, column) in sides.items()
        )
        count_exprs = (
            F.expr(f"count_if(side = {side}) AS rows_{side}") for side in sides
        )
        stack_args = ", ".join(
            f"'{table}', '{column}', orphan_value, rows_{side}"
            for side, (table, column) in enumerate(children, start=1)
        )
        return (
            keys_df.where("orphan_value <> ''")
            .groupBy("orphan_value")
            .agg(*count_exprs)
            .where("rows_0 = 0")
            .selectExpr(f"stack({len(children)}, {stack_args})")
            .toDF("table_name", "column_name", "orphan_value", "row_count")
        )

    orphans_df = union_all(
        find_orphans(parent, children) for parent, children in _RELATIONSHIPS.items()
    )
    return orphans_df.where("row_count > 0")


def out_of_range(staging: Staging) -> DataFrame:
    """List out-of-range values by record and measure, flagged as below or above the range."""
    rates_df = staging.raw("raw_fx_rates").select(
        TEXT.read("rate_date").alias("rate_date"),
        RATE.read("rate").alias("brl_per_usd"),
    )

    def check_range(measure: str) -> Column:
        low, high = domain.PLAUSIBLE_RANGES[measure]
        value = F.col(measure)
        return F.struct(
            F.lit(measure).alias("measure"),
            value.cast("double").alias("value"),
            F.when(value < low, "below").when(value > high, "above").alias("side"),
        )

    def find_violations(df: DataFrame, id_column: str, *measures: str) -> DataFrame:
        checked_df = df.select(
            id_column, F.inline(F.array(*map(check_range, measures)))
        )
        return checked_df.where("side IS NOT NULL").selectExpr(
            "measure", f"{id_column} AS record_id", "value", "side"
        )

    return union_all(
        [
            find_violations(staging.lines, "order_id", "price", "freight_value"),
            find_violations(staging.payments, "order_id", "payment_value"),
            find_violations(staging.reviews, "order_id", "review_score"),
            find_violations(
                with_delivery_timing(staging.orders), "order_id", "delivery_days"
            ),
            find_violations(rates_df, "rate_date", "brl_per_usd"),
        ]
    )


def unaccepted_values(staging: Staging) -> DataFrame:
    """Count invalid order statuses, payment types and review scores. Null scores are allowed."""

    def find_invalid(
        table: str, df: DataFrame, column: str, allowed: tuple
    ) -> DataFrame:
        return df.where(is_null_or_not_in(F.col(column), allowed)).selectExpr(
            f"'{table}' AS table_name",
            f"'{column}' AS column_name",
            f"string({column}) AS bad_value",
        )

    scored_reviews_df = staging.reviews.where("review_score IS NOT NULL")
    invalid_df = union_all(
        [
            find_invalid(
                "raw_orders", staging.orders, "order_status", domain.ORDER_STATUSES
            ),
            find_invalid(
                "raw_order_extracts",
                staging.extracts,
                "order_status",
                domain.ORDER_STATUSES,
            ),
            find_invalid(
                "raw_order_payments",
                staging.payments,
                "payment_type",
                domain.PAYMENT_TYPES,
            ),
            find_invalid(
                "raw_order_reviews",
                scored_reviews_df,
                "review_score",
                domain.REVIEW_SCORES,
            ),
        ]
    )
    return invalid_df.groupBy(*invalid_df.columns).agg(F.count("*").alias("row_count"))


def id_format(raw: RawSource) -> DataFrame:
    """Count missing and malformed identifiers in each ID column of the order tables."""

    def count_invalid_ids(table: str, columns: tuple[str, ...]) -> DataFrame:
        count_exprs = [
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(name).alias("column_name"),
                F.count("*").alias("row_count"),
                F.count_if(value.isNull()).alias("missing"),
                F.count_if(is_malformed(value, domain.ID_PATTERN)).alias("failures"),
            )
            for name, value in nullify_empty_strings(columns).items()
        ]
        return (
            raw(table)
            .agg(F.array(*count_exprs).alias("counts"))
            .select(F.inline("counts"))
        )

    counts_df = union_all(
        count_invalid_ids(table, columns) for table, columns in _ID_COLUMNS.items()
    )
    return counts_df.withColumn("status", get_check_status(F.col("failures")))


def delivered_without_date(raw_orders: DataFrame) -> DataFrame:
    """List delivered orders with no delivery timestamp, each with the overall check status."""
    # Filter on the raw column, which supports predicate pushdown, unlike the staged one.
    delivered_df = stage("stg_orders", raw_orders.where(DELIVERED_HAS_DATE.condition))
    undated_df = materialize(
        DELIVERED_HAS_DATE.offenders(delivered_df).select("order_id"), "undated"
    )
    failure_count = undated_df.agg(F.count("*")).scalar()
    return undated_df.select("order_id", failure_count.alias("failures")).withColumn(
        "status", get_check_status(F.col("failures"), DELIVERED_HAS_DATE.tolerance)
    )


def review_mean_by_month(scored_orders: DataFrame) -> DataFrame:
    """Return each purchase month's mean review score, failing those outside the expected range."""
    monthly_df = (
        scored_orders.where("purchased_at IS NOT NULL")
        .groupBy(month_of("purchased_at").alias("month"))
        .agg(
            F.count("*").alias("order_count"),
            F.count("review_score").alias("scored_orders"),
            F.avg("review_score").alias("mean_score"),
        )
    )
    is_out_of_range = outside(F.col("mean_score"), *domain.MEAN_REVIEW_RANGE)
    return monthly_df.withColumn(
        "status", F.when(is_out_of_range, FAIL).otherwise(PASS)
    )


def payment_reconciliation(
    orders: DataFrame, order_items: DataFrame, payments: DataFrame
) -> DataFrame:
    """List orders whose payments do not reconcile with their total item price and freight."""
    null_amount = F.lit(None).cast(TOTAL_TYPE)

    def to_ledger_entries(
        df: DataFrame, in_orders: bool, billed: Column, paid: Column
    ) -> DataFrame:
        return df.where("order_id IS NOT NULL").select(
            "order_id",
            F.lit(in_orders).alias("listed"),
            billed.alias("billed"),
            paid.alias("paid"),
        )

    ledger_df = union_all(
        [
            to_ledger_entries(orders, True, null_amount, null_amount),
            to_ledger_entries(
                order_items,
                False,
                coalesce_zero("price") + coalesce_zero("freight_value"),
                null_amount,
            ),
            to_ledger_entries(
                payments, False, null_amount, coalesce_zero("payment_value")
            ),
        ]
    )
    balances_df = ledger_df.groupBy("order_id").agg(
        F.bool_or("listed").alias("listed"),
        sum_amount("billed").alias("billed"),
        sum_amount("paid").alias("paid"),
    )
    return balances_df.selectExpr(
        "order_id",
        "billed",
        "paid",
        f"CAST(paid - billed AS {TOTAL_TYPE}) AS difference",
        """CASE WHEN NOT listed THEN 'unknown_order'
                WHEN billed IS NULL THEN 'no_lines'
                WHEN paid IS NULL THEN 'no_payments'
                WHEN paid > billed THEN 'overpaid'
                WHEN paid < billed THEN 'underpaid' END AS issue""",
    ).where("issue IS NOT NULL")


def snapshot_drift(orders: DataFrame, status_versions: DataFrame) -> DataFrame:
    """List mismatches between the orders table and the current status history records."""
    orders_df = orders.selectExpr("order_id", "order_status", "true AS listed")
    snapshot_df = status_versions.where("valid_to IS NULL").selectExpr(
        "order_id", "order_status AS snapshot_status", "valid_from AS snapshot_since"
    )
    issue = F.expr(
        """CASE WHEN listed IS NULL THEN 'unknown_order'
                WHEN snapshot_since IS NULL THEN 'never_extracted'
                WHEN order_status IS DISTINCT FROM snapshot_status THEN 'status_differs' END"""
    )
    joined_df = orders_df.join(snapshot_df, "order_id", "full").withColumn(
        "issue", issue
    )
    return joined_df.where("issue IS NOT NULL").drop("listed")
