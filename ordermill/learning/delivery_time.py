"""Predict delivery time from features available at purchase time."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.domain import PLAUSIBLE_RANGES
from ordermill.functions.measures import great_circle_km
from ordermill.functions.times import timestamp_ntz_literal, elapsed_days
from ordermill.learning.features import clipped, flag, linear_score, build_training_set
from ordermill.models.dimensions import AXES
from ordermill.models.intermediate import with_destination, with_origin
from ordermill.operators.joins import broadcast_if_small, lookup_join
from ordermill.sources.scratch import materialize

SHORTEST, LONGEST = PLAUSIBLE_RANGES["delivery_days"]

# Prior strength, as a pseudo-count of orders, for shrinking weights and state effects towards zero.
_PRIOR_ORDERS = 10


def _feature_columns() -> dict[str, Column]:
    return {
        "promised_days": F.log1p(clipped("promised_days", 0, 120)),
        "has_no_promise": flag("promised_days IS NULL OR promised_days <= 0"),
        "distance": clipped("distance_km", 0, 5_000),
        "root_distance": F.sqrt(clipped("distance_km", 0, 5_000)),
        "has_no_distance": flag("distance_km IS NULL"),
        "basket_size": F.log1p(clipped("item_count", 0, 20)),
        "freight": F.log1p(clipped("dearest_freight", 0, 500)),
        "before_weekend": flag("weekday(purchased_at) IN (4, 5)"),
    }


def predict_delivery_days(
    orders_with_timing: DataFrame,
    lines: DataFrame,
    sellers: DataFrame,
    geography: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Train on orders delivered before `cutoff` and predict for those purchased on or after it.

    Ridge regression on log-transformed days estimates the typical delivery time rather than a
    mean skewed by outliers, and trains in one pass. Falls back to the promised delivery time
    when there is no training data.
    """
    enriched_orders = _with_shipment_features(
        orders_with_timing, lines, sellers, geography
    )
    orders = materialize(_build_features(enriched_orders, cutoff), "purchases")
    train_count, global_mean = (
        orders.where("is_example").agg(F.count("*"), F.avg(_log_days())).first()
    )
    prediction = F.col("promised_days")
    if train_count:
        orders = _with_state_effect(orders, global_mean)
        regression = LinearRegression(
            solver="normal", regParam=_PRIOR_ORDERS / train_count
        )
        model = regression.fit(
            build_training_set(orders.where("is_example"), _log_days())
        )
        prediction = F.expm1(linear_score(model))
    predictions_df = orders.where("is_later").withColumn("predicted", prediction)
    return predictions_df.select(
        "order_id",
        "actual_days",
        clipped("predicted", SHORTEST, LONGEST).alias("predicted_days"),
    )


def _with_shipment_features(
    orders: DataFrame, lines: DataFrame, sellers: DataFrame, geography: DataFrame
) -> DataFrame:
    """Add each order's item count, max freight and distance from seller centroid to customer."""
    shipments = (
        with_origin(lines, sellers, geography)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("item_count"),
            F.max("freight_value").alias("dearest_freight"),
            F.struct(*(F.avg(f"origin.{axis}").alias(axis) for axis in AXES)).alias(
                "origin"
            ),
        )
    )
    enriched_orders = with_destination(orders, geography).join(
        shipments, "order_id", "left"
    )
    return enriched_orders.withColumn(
        "distance_km", great_circle_km("origin", "destination")
    )


def _build_features(orders: DataFrame, cutoff: date) -> DataFrame:
    """Return each order's features, with flags marking the training and scoring sets."""
    delivered_before_cutoff = F.col("delivered_to_customer_at") < timestamp_ntz_literal(
        cutoff
    )
    promised_days = elapsed_days("purchased_at", "estimated_delivery_at")
    return orders.withColumn("promised_days", promised_days).select(
        "order_id",
        F.col("delivery_days").alias("actual_days"),
        "promised_days",
        "customer_state",
        F.array(*_feature_columns().values()).alias("features"),
        (
            delivered_before_cutoff & F.col("delivery_days").between(SHORTEST, LONGEST)
        ).alias("is_example"),
        (F.col("purchased_at") >= timestamp_ntz_literal(cutoff)).alias("is_later"),
    )


def _log_days() -> Column:
    return F.log1p("actual_days")


def _with_state_effect(orders: DataFrame, global_mean: float) -> DataFrame:
    """Append a smoothed, mean-centred target encoding of the customer state to the features."""
    effect = F.sum(_log_days() - global_mean) / (F.count("*") + _PRIOR_ORDERS)
    state_effects = (
        orders.where("is_example").groupBy("customer_state").agg(effect.alias("effect"))
    )
    state_effects = broadcast_if_small(materialize(state_effects, "states"))
    return lookup_join(orders, state_effects, "customer_state", "left").withColumn(
        "features", F.expr("array_append(features, coalesce(effect, 0D))")
    )
