"""Raw input schemas. All columns are strings except a few metadata columns added by the feeds."""

from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

RAW_COLUMNS = {
    "raw_orders": (
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    "raw_order_items": (
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
    ),
    "raw_order_payments": (
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
    ),
    "raw_order_reviews": (
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
    ),
    "raw_customers": (
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ),
    "raw_products": (
        "product_id",
        "product_category_name",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    ),
    "raw_sellers": (
        "seller_id",
        "seller_zip_code_prefix",
        "seller_city",
        "seller_state",
    ),
    "raw_geolocation": (
        "geolocation_zip_code_prefix",
        "geolocation_lat",
        "geolocation_lng",
        "geolocation_city",
        "geolocation_state",
    ),
    "raw_category_translation": (
        "product_category_name",
        "product_category_name_english",
    ),
    "raw_fx_rates": (
        "rate_date",
        "base_currency",
        "quote_currency",
        "rate",
        "loaded_at",
    ),
    "raw_fx_responses": (
        "fetch_id",
        "request_kind",
        "requested_from",
        "requested_to",
        "fetched_at",
        "payload",
    ),
    "raw_order_extracts": (
        "order_id",
        "order_status",
        "order_purchase_timestamp",
        "extracted_at",
        "received_at",
    ),
}

_STAMP_TYPES = {
    "fetch_id": LongType(),
    "fetched_at": TimestampNTZType(),
    "loaded_at": TimestampNTZType(),
    "extracted_at": TimestampNTZType(),
    "received_at": TimestampNTZType(),
}

# Load date column added to orders and order items during landing.
LOAD_DAY = "loaded_for_date"

# Tables fully reloaded on every run; orders and order items are landed incrementally by day.
REFERENCE_TABLES = (
    "raw_customers",
    "raw_products",
    "raw_sellers",
    "raw_geolocation",
    "raw_order_payments",
    "raw_order_reviews",
    "raw_category_translation",
)

# Input tables for a daily run.
EXPORTED_TABLES = (
    *REFERENCE_TABLES,
    "raw_orders",
    "raw_order_items",
    "raw_fx_responses",
)


def raw_schema(table_name: str) -> StructType:
    """Return the schema of a raw table."""
    return StructType(
        [
            StructField(name, _STAMP_TYPES.get(name, StringType()))
            for name in RAW_COLUMNS[table_name]
        ]
    )
