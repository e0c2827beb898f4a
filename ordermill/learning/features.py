"""Feature engineering and scoring helpers for linear models."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def clipped(expr: str, lower: float, upper: float, fill_value: float = 0) -> Column:
    """Fill nulls in a SQL expression and clip it to a range, limiting the effect of outliers."""
    return F.expr(
        f"least(greatest(coalesce(double({expr}), {fill_value}), {lower}), {upper})"
    )


def flag(condition: str) -> Column:
    """Return 1 where a SQL condition is true and 0 where it is false or null."""
    return F.expr(f"if({condition}, 1D, 0D)")


def build_training_set(df: DataFrame, label: Column) -> DataFrame:
    """Select the `features` array as a vector and a `label` column for Spark ML estimators."""
    return df.select(
        array_to_vector(F.col("features")).alias("features"), label.alias("label")
    )


def linear_score(model: LinearRegressionModel | LogisticRegressionModel) -> Column:
    """Return a fitted model's linear predictor as a SQL expression over the `features` array."""
    weights = model.coefficients.toArray().tolist()
    terms = (f"features[{i}] * {weight!r}D" for i, weight in enumerate(weights))
    return F.expr(" + ".join([f"{model.intercept!r}D", *terms]))
