"""Streaming loads for raw orders and the order line fact table. Late data is never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ordermill.functions.measures import sum_amount
from ordermill.functions.parsing import TEXT
from ordermill.models.facts import fct_order_items
from ordermill.models.marts import LINE_FACT
from ordermill.models.staging import Staging, stage
from ordermill.operators.joins import prefilter_lookup
from ordermill.plans.landing import LANDED_ORDERS, load_day_of_order
from ordermill.session import run_together
from ordermill.sources.schemas import LOAD_DAY
from ordermill.sources.store import StoreView, Table, TableStore, Transaction
from ordermill.streaming.runner import build_batch_writer

UNDATED_ORDERS = Table("undated_orders")


def land_orders(order_stream: DataFrame, store: TableStore) -> DataStreamWriter:
    """Append raw orders partitioned by purchase date, and quarantine those without one."""

    def process_batch(transaction: Transaction, batch: DataFrame) -> None:
        dated = batch.where(F.isnotnull(LOAD_DAY))
        undated = batch.where(F.isnull(LOAD_DAY))
        run_together(
            store.spark,
            lambda: transaction.append(LANDED_ORDERS, dated),
            lambda: transaction.append(UNDATED_ORDERS, undated.hint("rebalance")),
        )

    with_load_day = order_stream.withColumn(LOAD_DAY, load_day_of_order())
    return build_batch_writer(with_load_day, store, "land_orders", process_batch)


def landed_order_counts(view: StoreView) -> DataFrame:
    """Count rows and distinct orders per load date. Quarantined rows have a null date."""
    orders = view.read(LANDED_ORDERS).unionByName(
        view.read(UNDATED_ORDERS), allowMissingColumns=True
    )
    return orders.groupBy(F.col(LOAD_DAY).alias("load_date")).agg(
        F.count("*").alias("row_count"),
        F.countDistinct(TEXT.read("order_id")).alias("order_count"),
    )


def extend_line_fact(
    line_stream: DataFrame, staging: Staging, store: TableStore
) -> DataStreamWriter:
    """Enrich raw order lines from `staging` and append them to the fact table, regardless of date.

    The joins run inside each micro-batch, where AQE can handle skewed product or order keys.
    """

    def process_batch(transaction: Transaction, lines: DataFrame) -> None:
        products = prefilter_lookup(lines, staging.products, "product_id")
        orders = prefilter_lookup(lines, staging.orders, "order_id")
        enriched = fct_order_items(lines, products, staging.translations, orders)
        transaction.append(LINE_FACT, enriched)

    return build_batch_writer(
        stage("stg_order_items", line_stream), store, "line_fact", process_batch
    )


def line_fact_totals(view: StoreView) -> DataFrame:
    """Return the fact table's line count and revenue by order date and product category."""
    return (
        view.read(LINE_FACT)
        .groupBy("order_date", "product_category")
        .agg(
            F.count("*").alias("line_count"),
            sum_amount("gross_item_value").alias("revenue"),
        )
    )
