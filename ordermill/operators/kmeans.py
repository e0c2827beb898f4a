"""Weighted k-means with explicit initial centres, which Spark's estimator does not support."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

type Centre = tuple[float, ...]

# The last digits of floating-point sums depend on row order, so round centres for reproducibility.
_CENTRE_DECIMALS = 9


def nearest_centre(feature_cols: Sequence[str], centres: Sequence[Centre]) -> Column:
    """Return a struct of the squared `distance` to the nearest centre and its index, `number`."""

    def build_distance_sql(cluster_id: int, centre: Centre) -> str:
        offsets = [
            f"({feature} - {value!r}D)"
            for feature, value in zip(feature_cols, centre, strict=True)
        ]
        squared_distance = " + ".join(f"{offset} * {offset}" for offset in offsets)
        return f"struct({squared_distance} AS distance, {cluster_id} AS number)"

    candidates = ", ".join(
        build_distance_sql(cluster_id, centre)
        for cluster_id, centre in enumerate(centres)
    )
    return F.expr(f"array_min(array({candidates}))")


def fit_centres(
    points: DataFrame,
    feature_cols: Sequence[str],
    weight_col: str,
    initial_centres: Sequence[Centre],
    tolerance: float,
    max_steps: int = 500,
) -> list[Centre]:
    """Update the centres until each is within `tolerance` of its cluster's weighted mean.

    Each iteration reduces the weighted sum of squared distances. It scans `points` once and
    collects one row per cluster, so cache or materialize `points` first. Raises RuntimeError if
    the centres do not converge within `max_steps` iterations.
    """
    centres = list(initial_centres)
    weighted_means = [
        F.expr(f"sum({feature} * {weight_col}) / sum({weight_col})")
        for feature in feature_cols
    ]
    for _ in range(max_steps):
        assignments = points.withColumn(
            "nearest", nearest_centre(feature_cols, centres)
        )
        new_centres = {
            cluster_id: tuple(round(value, _CENTRE_DECIMALS) for value in mean)
            for cluster_id, *mean in assignments.groupBy("nearest.number")
            .agg(*weighted_means)
            .collect()
        }
        # Reinitialize an empty cluster at the point with the highest weighted squared distance.
        if empty_clusters := [
            cluster_id
            for cluster_id in range(len(centres))
            if cluster_id not in new_centres
        ]:
            candidates = assignments.where(F.col("nearest.distance") > tolerance**2)
            cost = F.col("nearest.distance") * F.col(weight_col)
            if (
                max_cost_point := candidates.orderBy(cost.desc(), *feature_cols)
                .select(*feature_cols)
                .first()
            ):
                centres[empty_clusters[0]] = tuple(max_cost_point)
                continue
        if all(
            math.dist(centres[cluster_id], mean) <= tolerance
            for cluster_id, mean in new_centres.items()
        ):
            return centres
        centres = [
            new_centres.get(cluster_id, centre)
            for cluster_id, centre in enumerate(centres)
        ]
    raise RuntimeError(f"the centres did not settle within {max_steps} steps")
