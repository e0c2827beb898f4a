"""Staging models that cast and rename raw columns, without filtering or joining rows."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ordermill.functions.parsing import (
    DAY,
    INTEGER,
    MONEY,
    NUMBER,
    RATE,
    TEXT,
    TIME,
    TextType,
)
from ordermill.sources.raw import LandedSource, RawSource, open_source
from ordermill.sources.store import TableStore


class Field(NamedTuple):
    """A raw column, the type to parse it as, and an optional staging alias."""

    source: str
    kind: TextType = TEXT
    renamed: str | None = None

    @property
    def name(self) -> str:
        """The column's name in the staging model."""
        return self.renamed or self.source


STAGING_MODELS = {
    "stg_orders": (
        Field("order_id"),
        Field("customer_id"),
        Field("order_status"),
        Field("order_purchase_timestamp", TIME, "purchased_at"),
        Field("order_approved_at", TIME, "approved_at"),
        Field("order_delivered_carrier_date", TIME, "delivered_to_carrier_at"),
        Field("order_delivered_customer_date", TIME, "delivered_to_customer_at"),
        Field("order_estimated_delivery_date", TIME, "estimated_delivery_at"),
    ),
    "stg_order_items": (
        Field("order_id"),
        Field("order_item_id", INTEGER, "order_item_number"),
        Field("product_id"),
        Field("seller_id"),
        Field("shipping_limit_date", TIME, "shipping_limit_at"),
        Field("price", MONEY),
        Field("freight_value", MONEY),
    ),
    "stg_order_payments": (
        Field("order_id"),
        Field("payment_sequential", INTEGER),
        Field("payment_type"),
        Field("payment_installments", INTEGER),
        Field("payment_value", MONEY),
    ),
    "stg_order_reviews": (
        Field("review_id"),
        Field("order_id"),
        Field("review_score", INTEGER),
        Field("review_comment_title"),
        Field("review_comment_message"),
        Field("review_creation_date", TIME, "review_created_at"),
        Field("review_answer_timestamp", TIME, "review_answered_at"),
    ),
    "stg_customers": (
        Field("customer_id"),
        Field("customer_unique_id"),
        Field("customer_zip_code_prefix", TEXT, "zip_code_prefix"),
        Field("customer_city", TEXT, "city"),
        Field("customer_state", TEXT, "state"),
    ),
    "stg_products": (
        Field("product_id"),
        Field("product_category_name"),
        Field("product_photos_qty", INTEGER),
        Field("product_weight_g", NUMBER),
        Field("product_length_cm", NUMBER),
        Field("product_height_cm", NUMBER),
        Field("product_width_cm", NUMBER),
    ),
    "stg_sellers": (
        Field("seller_id"),
        Field("seller_zip_code_prefix", TEXT, "zip_code_prefix"),
        Field("seller_city", TEXT, "city"),
        Field("seller_state", TEXT, "state"),
    ),
    "stg_geolocation": (
        Field("geolocation_zip_code_prefix", TEXT, "zip_code_prefix"),
        Field("geolocation_lat", NUMBER, "latitude"),
        Field("geolocation_lng", NUMBER, "longitude"),
        Field("geolocation_city", TEXT, "city"),
        Field("geolocation_state", TEXT, "state"),
    ),
    "stg_category_translation": (
        Field("product_category_name"),
        Field("product_category_name_english", TEXT, "category_name_english"),
    ),
    "stg_fx_rates": (
        Field("rate_date", DAY),
        Field("base_currency"),
        Field("quote_currency"),
        Field("rate", RATE, "brl_per_usd"),
    ),
}


def get_raw_table_name(model_name: str) -> str:
    """Return the name of the raw table that a staging model reads."""
    return "raw_" + model_name.removeprefix("stg_")


def stage(
    model_name: str, raw_df: DataFrame, keep_raw_as: str | None = None
) -> DataFrame:
    """Apply the named staging model's schema to a raw batch or streaming DataFrame.

    If `keep_raw_as` is set, also preserve each original row in a struct column of that name.
    """
    columns = [
        f"{field.kind.sql(field.source)} AS {field.name}"
        for field in STAGING_MODELS[model_name]
    ]
    if keep_raw_as:
        columns.append(f"struct(*) AS {keep_raw_as}")
    return raw_df.selectExpr(*columns)


def stage_extracts(raw_df: DataFrame) -> DataFrame:
    """Parse the nightly status extracts, which feed the status history but no mart."""
    return raw_df.selectExpr(
        f"{TEXT.sql('order_id')} AS order_id",
        f"{TEXT.sql('order_status')} AS order_status",
        f"{TIME.sql('order_purchase_timestamp')} AS purchased_at",
        "extracted_at",
        "received_at",
    )


def _model_property(model_name: str) -> property:
    return property(lambda staging: staging[model_name], doc=f"The model {model_name}.")


class Staging:
    """The staging models of a raw source as lazy DataFrames, e.g. `staging["stg_orders"]`."""

    def __init__(self, spark: SparkSession, raw: RawSource) -> None:
        self.spark = spark
        self.raw = raw

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "Staging":
        """Stage a warehouse's raw layer or a directory of raw Parquet tables."""
        return cls(spark, open_source(spark, location))

    @classmethod
    def landed(cls, raw_layer: TableStore) -> "Staging":
        """Stage the current contents of a raw layer."""
        return cls(raw_layer.spark, LandedSource(raw_layer.view()))

    def landed_after(self, load_date: date) -> "Staging":
        """Skip orders and lines loaded on or before `load_date`, if partitioned by load date."""
        if isinstance(self.raw, LandedSource):
            return Staging(self.spark, LandedSource(self.raw.landed, after=load_date))
        return self

    def __getitem__(self, model_name: str) -> DataFrame:
        return stage(model_name, self.raw(get_raw_table_name(model_name)))

    orders = _model_property("stg_orders")
    lines = _model_property("stg_order_items")
    payments = _model_property("stg_order_payments")
    reviews = _model_property("stg_order_reviews")
    customers = _model_property("stg_customers")
    products = _model_property("stg_products")
    sellers = _model_property("stg_sellers")
    geolocation = _model_property("stg_geolocation")
    translations = _model_property("stg_category_translation")
    rates = _model_property("stg_fx_rates")

    @property
    def extracts(self) -> DataFrame:
        """The typed status extracts."""
        return stage_extracts(self.raw("raw_order_extracts"))
