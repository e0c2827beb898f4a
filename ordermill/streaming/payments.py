"""Streaming payment jobs: running daily totals and row-level data quality checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ordermill.domain import PAYMENT_TYPES, PLAUSIBLE_RANGES
from ordermill.frames import cached
from ordermill.functions.measures import convert_to_usd, sum_amount
from ordermill.models.intermediate import (
    payment_totals,
    with_daily_rate,
    with_order_date,
)
from ordermill.models.marts import DAILY_RATES, derive_model
from ordermill.models.staging import Staging, stage
from ordermill.operators.joins import lookup_join, prefilter_lookup
from ordermill.operators.merge import add_to_running_totals
from ordermill.quality.checks import is_null_or_not_in, outside, get_check_status
from ordermill.session import run_together
from ordermill.sources.store import StoreView, Table, TableStore, Transaction
from ordermill.streaming.runner import build_batch_writer

DAILY_GMV = Table("daily_gmv")
ACCEPTED_PAYMENTS = Table("accepted_payments")
QUARANTINED_PAYMENTS = Table("quarantined_payments")
PAYMENT_CHECK_COUNTS = Table("payment_check_counts")


def track_daily_gmv(
    payment_stream: DataFrame, staging: Staging, store: TableStore
) -> DataStreamWriter:
    """Add raw payments to running totals by order date, ignoring those with no matching order.

    Each day's USD value is recomputed from its BRL total so that rounding errors do not accumulate.
    """

    def process_batch(transaction: Transaction, payments: DataFrame) -> None:
        increments = (
            payment_totals(payments)
            .join(with_order_date(staging.orders), "order_id")
            .groupBy("order_date")
            .agg(
                F.sum("payment_count").alias("payment_count"),
                sum_amount("total_payment_value").alias("gmv_brl"),
            )
        )
        totals = add_to_running_totals(
            transaction, DAILY_GMV, increments, ["order_date"]
        )
        converted = with_daily_rate(
            totals, derive_model(staging, DAILY_RATES.name)
        ).select(
            *totals.columns, convert_to_usd("gmv_brl", "brl_per_usd").alias("gmv_usd")
        )
        transaction.replace(DAILY_GMV, converted)

    return build_batch_writer(
        stage("stg_order_payments", payment_stream), store, "daily_gmv", process_batch
    )


def _failure_conditions() -> dict[str, Column]:
    return {
        "order_id_not_null": F.isnull("order_id"),
        "order_exists": F.expr("order_id IS NOT NULL AND is_known IS NULL"),
        "value_not_null": F.isnull("payment_value"),
        "value_between": outside(
            F.col("payment_value"), *PLAUSIBLE_RANGES["payment_value"]
        ),
        "type_in_set": is_null_or_not_in(F.col("payment_type"), PAYMENT_TYPES),
    }


def _with_failed_checks(payments: DataFrame, orders: DataFrame) -> DataFrame:
    known_orders = prefilter_lookup(payments, orders, "order_id").selectExpr(
        "order_id", "true AS is_known"
    )
    failed_checks = F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in _failure_conditions().items()))
    )
    return lookup_join(payments, known_orders, "order_id", "left").select(
        *payments.columns, failed_checks.alias("failed_checks")
    )


def _check_counts(checked: DataFrame) -> DataFrame:
    return checked.selectExpr(
        "count(*) AS rows_checked",
        *(
            f"count_if(array_contains(failed_checks, '{name}')) AS {name}"
            for name in _failure_conditions()
        ),
        "count_if(size(failed_checks) > 0) AS any",
    ).unpivot("rows_checked", None, "check_name", "failures")


def monitor_payments(
    payment_stream: DataFrame, staging: Staging, store: TableStore
) -> DataStreamWriter:
    """Store valid payments as typed rows; quarantine the rest as raw rows with their failed checks."""

    def process_batch(transaction: Transaction, batch: DataFrame) -> None:
        payments = stage("stg_order_payments", batch, keep_raw_as="raw")
        with cached(_with_failed_checks(payments, staging.orders)) as checked:
            accepted = checked.where("size(failed_checks) = 0").drop(
                "raw", "failed_checks"
            )
            rejected = checked.where("size(failed_checks) > 0").select(
                "raw.*", "failed_checks"
            )
            counts = _check_counts(checked)
            totals = add_to_running_totals(
                transaction, PAYMENT_CHECK_COUNTS, counts, ["check_name"]
            )
            run_together(
                store.spark,
                lambda: transaction.append(ACCEPTED_PAYMENTS, accepted),
                lambda: transaction.append(
                    QUARANTINED_PAYMENTS, rejected.hint("rebalance")
                ),
                lambda: transaction.replace(PAYMENT_CHECK_COUNTS, totals),
            )

    return build_batch_writer(payment_stream, store, "monitor_payments", process_batch)


def payment_check_status(view: StoreView) -> DataFrame:
    """Return each check's running counts and status; 'any' counts the quarantined rows."""
    return view.read(PAYMENT_CHECK_COUNTS).withColumn(
        "status", get_check_status(F.col("failures"))
    )
