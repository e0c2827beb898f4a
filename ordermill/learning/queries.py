"""Queries that fit models and return their results.

`data_dir` is a directory of raw Parquet tables or a warehouse root.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermill.learning import delivery_time, forecast, reviews, zones
from ordermill.models.dimensions import prefix_positions
from ordermill.models.intermediate import (
    lines_with_value_and_category,
    with_account,
    with_delivery_timing,
    with_line_totals,
    with_review_score,
)
from ordermill.models.staging import Staging

# Models train on orders before this date and score orders on or after it.
TRAINING_CUTOFF = date(2018, 7, 1)


def _reviewed_orders(staging: Staging) -> DataFrame:
    orders = with_line_totals(with_delivery_timing(staging.orders), staging.lines)
    return with_review_score(orders, staging.reviews)


def _sales(staging: Staging) -> DataFrame:
    lines = lines_with_value_and_category(
        staging.lines, staging.products, staging.translations
    )
    return forecast.materialize_daily_sales(
        lines, with_account(staging.orders, staging.customers)
    )


def delivery_zone_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster zip code prefixes into eight delivery zones, weighted by customer account count."""
    staging = Staging.open(spark, data_dir)
    return zones.delivery_zones(
        prefix_positions(staging.geolocation), staging.customers
    )


def review_score_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the partial effects of delivery time, lateness and basket size on review scores."""
    return reviews.estimate_score_effects(
        _reviewed_orders(Staging.open(spark, data_dir))
    )


def low_review_risk(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the low-review probability of delivered orders purchased on or after `cutoff`."""
    return reviews.score_low_review_risk(
        _reviewed_orders(Staging.open(spark, data_dir)), cutoff
    )


def delivery_days_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict delivery days, as of purchase time, for orders purchased on or after `cutoff`."""
    staging = Staging.open(spark, data_dir)
    orders = with_delivery_timing(with_account(staging.orders, staging.customers))
    return delivery_time.predict_delivery_days(
        orders,
        staging.lines,
        staging.sellers,
        prefix_positions(staging.geolocation),
        cutoff,
    )


def daily_gmv_forecast(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Forecast daily GMV by customer state and product category for the next four weeks."""
    return forecast.forecast_gmv(_sales(Staging.open(spark, data_dir)), as_of)


def daily_gmv_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the forecast on the last four weeks against a baseline repeating the prior four."""
    return forecast.backtest(_sales(Staging.open(spark, data_dir)))
