"""Data quality suites: 25 checks on the staging models and 38 on the star schema."""

from pyspark.sql import functions as F

from ordermill import domain
from ordermill.quality import checks
from ordermill.quality.checks import Check, Suite


def _primary_key_checks(column: str) -> tuple[Check, Check]:
    return checks.not_null(column), checks.unique(column)


def _range_check(measure: str) -> Check:
    return checks.between(measure, *domain.PLAUSIBLE_RANGES[measure])


# The source has a few known undated deliveries. Exceeding the tolerance suggests an upstream bug.
DELIVERED_HAS_DATE = (
    checks.row_check("delivered_has_date", "delivered_to_customer_at", F.isnull)
    .where("order_status = 'delivered'")
    .warning_up_to(domain.UNDATED_DELIVERY_TOLERANCE)
)

STAGING_SUITE: Suite = {
    "stg_orders": (
        *_primary_key_checks("order_id"),
        checks.regex("order_id", domain.ID_PATTERN),
        checks.not_null("customer_id"),
        checks.accepted_values("order_status", domain.ORDER_STATUSES),
        DELIVERED_HAS_DATE,
    ),
    "stg_order_items": (checks.not_null("order_id"), checks.not_null("price")),
    "stg_order_payments": (
        checks.not_null("order_id"),
        checks.not_null("payment_value"),
    ),
    "stg_order_reviews": (
        checks.not_null("review_id"),
        checks.accepted_values("review_score", domain.REVIEW_SCORES),
    ),
    "stg_customers": (
        *_primary_key_checks("customer_id"),
        checks.not_null("customer_unique_id"),
    ),
    "stg_products": _primary_key_checks("product_id"),
    "stg_sellers": _primary_key_checks("seller_id"),
    "stg_category_translation": _primary_key_checks("product_category_name"),
    "stg_fx_rates": (
        *_primary_key_checks("rate_date"),
        checks.not_null("brl_per_usd"),
        _range_check("brl_per_usd"),
    ),
}

MARTS_SUITE: Suite = {
    "dim_customers": (
        *_primary_key_checks("customer_key"),
        *_primary_key_checks("customer_unique_id"),
        checks.unique_proportion("customer_unique_id", 1, 1),
    ),
    "dim_products": (
        *_primary_key_checks("product_key"),
        *_primary_key_checks("product_id"),
    ),
    "dim_sellers": (
        *_primary_key_checks("seller_key"),
        *_primary_key_checks("seller_id"),
    ),
    "dim_geography": _primary_key_checks("zip_code_prefix"),
    "dim_dates": _primary_key_checks("date_day"),
    "dim_fx_rates": (*_primary_key_checks("date_day"), checks.not_null("brl_per_usd")),
    "fct_orders": (
        checks.row_count(1),
        *_primary_key_checks("order_id"),
        checks.relationships("customer_key", "dim_customers", "customer_key"),
        checks.in_set("order_status", domain.ORDER_STATUSES),
        _range_check("delivery_days"),
        _range_check("review_score"),
        checks.accepted_values("review_score", domain.REVIEW_SCORES),
        checks.mean("review_score", *domain.MEAN_REVIEW_RANGE),
    ),
    "fct_order_items": (
        *_primary_key_checks("order_item_id"),
        checks.not_null("product_id"),
        _range_check("price"),
        _range_check("freight_value"),
    ),
    "fct_payments": (
        *_primary_key_checks("payment_id"),
        checks.in_set("payment_type", domain.PAYMENT_TYPES),
        _range_check("payment_value"),
    ),
}

ALL_CHECKS: Suite = {**STAGING_SUITE, **MARTS_SUITE}
