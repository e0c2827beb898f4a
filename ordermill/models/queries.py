"""Non-materialized models, computed directly from the raw tables.

`data_dir` is a directory of raw Parquet tables or a warehouse root.
"""

from pyspark.sql import DataFrame, SparkSession

from ordermill.models import intermediate
from ordermill.models.staging import Staging


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with their five timestamp columns parsed as TIMESTAMP_NTZ."""
    return Staging.open(spark, data_dir).orders


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with their item number, shipping deadline and decimal amounts."""
    return Staging.open(spark, data_dir).lines


def stg_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments with their sequence number, installments and decimal value."""
    return Staging.open(spark, data_dir).payments


def stg_order_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews with typed scores and timestamps, preserving their free text."""
    return Staging.open(spark, data_dir).reviews


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer accounts with their unique customer id and address."""
    return Staging.open(spark, data_dir).customers


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with typed weight, dimensions and photo count."""
    return Staging.open(spark, data_dir).products


def stg_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seller records with their address."""
    return Staging.open(spark, data_dir).sellers


def stg_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return geolocation points with their exact coordinates."""
    return Staging.open(spark, data_dir).geolocation


def int_orders_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its customer, customer location and delivery timing."""
    staging = Staging.open(spark, data_dir)
    return intermediate.orders_enriched(staging.orders, staging.customers)


def int_order_items_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line with its category, gross value and purchase time."""
    staging = Staging.open(spark, data_dir)
    return intermediate.order_items_joined(
        staging.lines, staging.products, staging.translations, staging.orders
    )


def agg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item count, total price and total freight per order id."""
    return intermediate.line_totals(Staging.open(spark, data_dir).lines)


def agg_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment count and total payment value per order id."""
    return intermediate.payment_totals(Staging.open(spark, data_dir).payments)


def agg_order_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum review score per order id."""
    return intermediate.review_scores(Staging.open(spark, data_dir).reviews)
