"""Estimate review score drivers and predict the risk of a low score."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.frames import create_local_dataframe
from ordermill.functions.times import timestamp_ntz_literal, elapsed_days
from ordermill.learning.features import clipped, flag, linear_score, build_training_set
from ordermill.operators.least_squares import fit_least_squares
from ordermill.sources.scratch import materialize

SCORE_PREDICTORS = ("delivery_days", "is_late", "item_count")
HIGHEST_LOW_SCORE = 2


def estimate_score_effects(order_fact: DataFrame) -> DataFrame:
    """Regress review score on delivery time, lateness and basket size using least squares."""
    orders = order_fact.withColumn(
        "is_late", F.expr("int(delivery_vs_estimate_days > 0)")
    )
    fit = fit_least_squares(orders, "review_score", SCORE_PREDICTORS)
    terms = ("intercept", *SCORE_PREDICTORS)
    coefficients = fit.coefficients or [None] * len(terms)
    return create_local_dataframe(
        orders.sparkSession,
        [
            (*pair, fit.rows, fit.r_squared)
            for pair in zip(terms, coefficients, strict=True)
        ],
        "term string, coefficient double, training_orders bigint, r_squared double",
    )


def _risk_features() -> dict[str, Column]:
    return {
        "delivery_days": clipped("delivery_days", 0, 60),
        "is_late": flag("delivery_vs_estimate_days > 0"),
        "days_late": F.log1p(clipped("delivery_vs_estimate_days", 0, 30)),
        "handover_days": clipped("handover_days", 0, 15),
        "basket_size": F.log1p(clipped("item_count", 0, 20)),
        "freight_share": clipped(
            "try_divide(freight_value, items_price + freight_value)", 0, 1
        ),
    }


def score_low_review_risk(enriched_orders: DataFrame, cutoff: date) -> DataFrame:
    """Train on deliveries purchased before `cutoff` and score later ones for low-review risk.

    `enriched_orders` must include delivery timing, line totals and review score. The model is a
    logistic regression, which gives calibrated probabilities. If either class is missing from
    the training set, every order falls back to the Laplace-smoothed rate of low scores.
    """
    deliveries = materialize(
        enriched_orders.where("delivery_days IS NOT NULL")
        .withColumn(
            "handover_days", elapsed_days("purchased_at", "delivered_to_carrier_at")
        )
        .select(
            "order_id",
            (F.col("purchased_at") < timestamp_ntz_literal(cutoff)).alias("is_past"),
            (F.col("review_score") <= HIGHEST_LOW_SCORE).alias("is_low"),
            F.array(*_risk_features().values()).alias("features"),
        ),
        "deliveries",
    )
    train_df = deliveries.where("is_past AND is_low IS NOT NULL")
    scoring_df = deliveries.where("NOT is_past")

    train_count, low_score_count = train_df.agg(
        F.count("*"), F.count_if("is_low")
    ).first()
    risk = F.lit((low_score_count + 1) / (train_count + 2))
    if 0 < low_score_count < train_count:
        # An L2 penalty weighted as one example keeps coefficients finite on small training sets.
        regression = LogisticRegression(regParam=1 / train_count, tol=1e-5)
        model = regression.fit(
            build_training_set(train_df, F.col("is_low").cast("double"))
        )
        risk = 1 / (1 + F.exp(-linear_score(model)))
    return scoring_df.select("order_id", "is_low", risk.alias("risk"))
