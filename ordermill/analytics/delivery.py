"""Delivery time metrics in relation to estimated dates, distance and review scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.measures import great_circle_km
from ordermill.functions.times import elapsed_days, month_of
from ordermill.models.intermediate import with_destination, with_origin
from ordermill.operators.joins import lookup_join

# Columns to correlate with the review score.
REVIEW_FACTORS = (
    "delivery_vs_estimate_days",
    "delivery_days",
    "freight_value",
    "item_count",
)

# Maps each order stage to its start and end timestamp columns.
STAGES = {
    "approval": ("purchased_at", "approved_at"),
    "handover": ("approved_at", "delivered_to_carrier_at"),
    "transit": ("delivered_to_carrier_at", "delivered_to_customer_at"),
}

DISTANCE_BAND_KM = 250

# Approximate percentiles have a relative rank error of at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000


def versus_estimate_by_state(orders_with_timing: DataFrame) -> DataFrame:
    """Compare actual and estimated delivery dates by state; a positive difference means late."""
    return (
        orders_with_timing.where("delivered_on_time IS NOT NULL")
        .groupBy("customer_state")
        .agg(
            F.count("*").alias("delivered_orders"),
            F.avg("delivery_days").alias("avg_delivery_days"),
            F.avg("delivery_vs_estimate_days").alias("avg_vs_estimate_days"),
            F.expr("avg(int(delivered_on_time)) AS on_time_rate"),
        )
    )


def percentiles_by_state(orders_with_timing: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 delivery days by state using mergeable quantile sketches."""
    quantiles = F.percentile_approx(
        "delivery_days", [0.5, 0.9, 0.99], _PERCENTILE_ACCURACY
    )
    return (
        orders_with_timing.where("delivery_days IS NOT NULL")
        .groupBy("customer_state")
        .agg(F.count("*").alias("order_count"), quantiles.alias("days"))
        .selectExpr(
            "customer_state",
            "order_count",
            "days[0] AS p50_days",
            "days[1] AS p90_days",
            "days[2] AS p99_days",
        )
    )


def stage_durations(orders: DataFrame) -> DataFrame:
    """Compute the average duration in days of each completed order stage, by purchase month.

    Negative durations are data errors: they are counted but excluded from the average.
    """
    durations = (
        elapsed_days(*time_cols).alias(stage) for stage, time_cols in STAGES.items()
    )
    return (
        orders.select(month_of("purchased_at").alias("month"), *durations)
        .unpivot("month", None, "stage", "days")
        .where("days IS NOT NULL")
        .groupBy("month", "stage")
        .agg(
            F.count("*").alias("order_count"),
            F.expr("count_if(days < 0) AS out_of_sequence"),
            F.expr("avg(days) FILTER (WHERE days >= 0) AS avg_days"),
        )
    )


def review_correlations(order_fact: DataFrame) -> DataFrame:
    """Correlate the review score with each factor; null if either has zero variance."""

    def build_stats_sql(factor: str) -> str:
        x = f"double({factor})"
        y = f"if({factor} IS NULL, NULL, review_score)"
        return f"""named_struct(
            'driver', '{factor}',
            'order_count', count({x}),
            'correlation', CASE WHEN min({x}) < max({x}) AND min({y}) < max({y})
                THEN try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y})) END)"""

    rated = order_fact.where("review_score IS NOT NULL")
    stats = rated.agg(
        F.array(*map(F.expr, map(build_stats_sql, REVIEW_FACTORS))).alias("figures")
    )
    return stats.select(F.inline("figures"))


def delivery_metrics_by_distance(
    lines: DataFrame,
    orders_with_timing: DataFrame,
    sellers: DataFrame,
    geography: DataFrame,
) -> DataFrame:
    """Compute average freight and delivery days by seller-to-customer distance band."""
    lines_with_origin = with_origin(lines, sellers, geography)
    band = F.expr(
        f"int(floor(distance_km / {DISTANCE_BAND_KM})) * {DISTANCE_BAND_KM} AS band_km"
    )
    return (
        lookup_join(
            lines_with_origin,
            with_destination(orders_with_timing, geography),
            "order_id",
        )
        .withColumn("distance_km", great_circle_km("origin", "destination"))
        .groupBy(band)
        .agg(
            F.count("*").alias("line_count"),
            F.expr(
                "try_divide(double(sum(freight_value)), count(freight_value)) AS avg_freight"
            ),
            F.avg("delivery_days").alias("avg_delivery_days"),
        )
    )
