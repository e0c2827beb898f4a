"""Ordinary least squares in a single aggregation, with rank deficiency detection."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Predictors are treated as collinear when their correlation matrix has an eigenvalue below this.
_DEPENDENCE_LIMIT = 1e-11


@dataclass(frozen=True)
class LinearFit:
    """A regression result. `coefficients` starts with the intercept, or is None if not unique."""

    rows: int
    coefficients: tuple[float, ...] | None = None
    r_squared: float | None = None


def fit_least_squares(
    df: DataFrame, target: str, predictors: Sequence[str]
) -> LinearFit:
    """Regress `target` on the predictors with an intercept, dropping rows with missing values.

    Spark computes the means and covariances; only that small system is solved on the driver.
    """
    columns = [*predictors, target]
    moments = (
        df.dropna(subset=columns)
        .agg(
            F.count("*").alias("rows"),
            F.array(*(F.avg(name) for name in columns)).alias("means"),
            F.array(*(F.min(name) < F.max(name) for name in columns)).alias("varies"),
            F.array(
                *(F.array(*(F.covar_pop(a, b) for b in columns)) for a in columns)
            ).alias("covariances"),
        )
        .first()
    )
    *predictors_vary, target_varies = moments.varies
    if not all(predictors_vary):
        return LinearFit(moments.rows)

    covariances = np.array(moments.covariances)
    means = np.array(moments.means)
    cov_xx = covariances[:-1, :-1]
    cov_xy = covariances[:-1, -1]
    stddevs = np.sqrt(np.diag(cov_xx))
    correlations = cov_xx / np.outer(stddevs, stddevs)
    if np.linalg.eigvalsh(correlations).min() < _DEPENDENCE_LIMIT:
        return LinearFit(moments.rows)

    slopes = np.linalg.solve(correlations, cov_xy / stddevs) / stddevs
    intercept = means[-1] - slopes @ means[:-1]
    r_squared = float(slopes @ cov_xy / covariances[-1, -1]) if target_varies else None
    return LinearFit(moments.rows, (float(intercept), *slopes.tolist()), r_squared)
