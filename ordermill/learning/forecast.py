"""Forecast daily gross merchandise value (GMV) by customer state and product category.

Most series are too sparse to estimate their own trend or weekly seasonality, so the forecast is
top-down: both are fitted to marketplace totals and each series is allocated a share. Its long-run
share is adjusted towards its recent and weekday shares using credibility weighting, so
high-volume series follow their own pattern and low-volume series follow the marketplace's.
"""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.frames import collect_distinct_dates, create_local_dataframe
from ordermill.models.intermediate import daily_sales
from ordermill.sources.scratch import materialize

log = logging.getLogger(__name__)

SERIES = ("customer_state", "product_category")

_FORECAST_SCHEMA = (
    "customer_state string, product_category string, forecast_date date, days_ahead int,"
    " forecast_gmv double"
)


@dataclass(frozen=True)
class ForecastSettings:
    """Forecast hyperparameters. A half-life is the age in days at which a day's weight halves.

    A series' own pattern gets 50% credibility at `credible_lines` order lines. A day with GMV above
    `peak_factor` times the centred four-week median (e.g. a promotion or data entry error) is an
    outlier, and larger outliers get lower weights. Set it to infinity to disable downweighting.
    """

    horizon: int = 28
    trend_half_life: float = 120
    long_run_half_life: float = 365
    recent_half_life: float = 21
    credible_lines: float = 400
    peak_factor: float = 4


@dataclass(frozen=True)
class _Marketplace:
    """Daily marketplace GMV up to `as_of`, with outlier weights in `ordinary` (1 = normal day)."""

    as_of: date
    gmv: np.ndarray
    ordinary: np.ndarray

    @classmethod
    def of(
        cls, totals: dict[date, float], as_of: date, peak_factor: float
    ) -> "_Marketplace":
        """Index totals by age, from `as_of` to the stable period's start, zero-filling gaps."""
        ages = range((as_of - find_stable_period(totals)[0]).days + 1)
        gmv = np.array([totals.get(as_of - timedelta(age), 0.0) for age in ages])
        rolling_median = (
            pd.Series(gmv).rolling(29, center=True, min_periods=1).median().to_numpy()
        )
        is_outlier = (rolling_median > 0) & (gmv / peak_factor > rolling_median)
        return cls(
            as_of,
            gmv,
            np.divide(rolling_median, gmv, out=np.ones(gmv.size), where=is_outlier)
            ** 2,
        )

    def weights(self, half_life: float) -> np.ndarray:
        """Return daily weights that combine exponential decay with outlier downweighting."""
        return self.ordinary * 0.5 ** (np.arange(len(self.gmv)) / half_life)

    def weighted_sales(self, half_life: float) -> np.ndarray:
        """Sum weighted GMV by weekday, indexed by age modulo 7."""
        return _sum_by_weekday(self.weights(half_life) * self.gmv)

    def forecast(self, days_ahead: np.ndarray, half_life: float) -> np.ndarray:
        """Extrapolate a linear trend with multiplicative weekly seasonality."""
        weights = self.weights(half_life)
        time = -np.arange(len(self.gmv))
        mean_time, mean_gmv = (
            np.average(values, weights=weights) for values in (time, self.gmv)
        )
        # Shrink the slope when the history is short relative to the forecast horizon.
        penalized_variance = (
            np.average((time - mean_time) ** 2, weights=weights)
            + np.mean(days_ahead) ** 2
        )
        slope = (
            np.average((time - mean_time) * self.gmv, weights=weights)
            / penalized_variance
        )
        trend = np.poly1d([slope, mean_gmv - slope * mean_time])
        expected = _sum_by_weekday(weights * trend(time))
        actual = self.weighted_sales(half_life)
        seasonality = np.divide(actual, expected, out=np.ones(7), where=expected > 0)
        return np.maximum(trend(days_ahead) * seasonality[-days_ahead % 7], 0)


def _sum_by_weekday(values: np.ndarray) -> np.ndarray:
    return np.bincount(np.arange(len(values)) % 7, values, minlength=7)


def materialize_daily_sales(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Materialize daily sales with a non-null date, as the forecast reads them more than once."""
    sales = daily_sales(lines, orders).where("order_date IS NOT NULL")
    return materialize(
        sales.withColumn("gmv", F.expr("coalesce(double(gmv), 0)")), "sales"
    )


def find_stable_period(sales_dates: Collection[date]) -> tuple[date, date]:
    """Return the start and end of the stable sales period, ignoring isolated outlier dates.

    The period's first and last weeks each have over half the median number of sales days per week.
    """
    days = np.array(sorted(day.toordinal() for day in sales_dates))
    forward_counts = np.searchsorted(days, days + 7) - np.arange(days.size)
    trailing_counts = np.arange(days.size) + 1 - np.searchsorted(days, days - 6)
    starts, ends = (
        days[2 * counts > np.median(counts)]
        for counts in (forward_counts, trailing_counts)
    )
    return date.fromordinal(starts[0]), date.fromordinal(ends[-1])


def forecast_gmv(
    sales: DataFrame,
    as_of: date | None = None,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Forecast each series' GMV in BRL for the days after `as_of`.

    `sales` comes from `materialize_daily_sales`; rows after `as_of` are ignored. `as_of` defaults
    to the end of the stable sales period, in which case any later dates are logged. Only daily
    marketplace totals are collected to the driver.
    """
    spark = sales.sparkSession
    totals = dict(sales.groupBy("order_date").sum("gmv").collect())
    if totals and as_of is None:
        as_of = find_stable_period(totals)[1]
        if excluded := [
            f"{day} ({totals[day]:.2f})" for day in sorted(totals) if day > as_of
        ]:
            log.warning(
                "steady sales end on %s; not used: %s", as_of, ", ".join(excluded)
            )
    totals = {day: gmv for day, gmv in totals.items() if day <= as_of}
    if not totals:
        return create_local_dataframe(spark, [], _FORECAST_SCHEMA)
    market = _Marketplace.of(totals, as_of, settings.peak_factor)

    predictions = market.forecast(
        np.arange(1, settings.horizon + 1), settings.trend_half_life
    )
    market_forecast = create_local_dataframe(
        spark,
        [
            (market.as_of + timedelta(days), days, -days % 7, gmv)
            for days, gmv in enumerate(predictions.tolist(), start=1)
        ],
        "forecast_date date, days_ahead int, weekday int, market_gmv double",
    )
    forecast = F.expr("market_gmv * share AS forecast_gmv")
    shares = _estimate_weekday_shares(
        sales.where(F.col("order_date") <= as_of), market, settings
    )
    joined_df = shares.join(F.broadcast(market_forecast), "weekday")
    return joined_df.select(*SERIES, "forecast_date", "days_ahead", forecast)


def _estimate_weekday_shares(
    sales: DataFrame, market: _Marketplace, settings: ForecastSettings
) -> DataFrame:
    """Estimate each series' share of marketplace GMV for each weekday."""
    age = F.datediff(F.lit(market.as_of), "order_date")
    outlier_ages = np.flatnonzero(market.ordinary < 1).tolist()
    outlier_weights = (
        F.when(age == i, float(market.ordinary[i])) for i in outlier_ages
    )
    day_weight = F.coalesce(*outlier_weights, (age < market.gmv.size).cast("double"))

    def weighted_sum(column: str, half_life: float) -> Column:
        return F.sum(day_weight * F.pow(0.5, age / half_life) * F.col(column))

    weekday_totals = sales.groupBy(*SERIES, (age % 7).alias("weekday")).agg(
        weighted_sum("gmv", settings.long_run_half_life).alias("long_run"),
        weighted_sum("gmv", settings.recent_half_life).alias("recent"),
        weighted_sum("line_count", settings.long_run_half_life).alias("lines"),
    )
    series_totals = weekday_totals.groupBy(*SERIES).agg(
        *(F.sum(name).alias(name) for name in ("long_run", "recent", "lines")),
        F.expr(
            "map_from_entries(collect_list(struct(weekday, long_run))) AS by_weekday"
        ),
    )

    market_by_weekday = market.weighted_sales(settings.long_run_half_life)
    market_long_run = F.lit(float(market_by_weekday.sum()))
    market_recent = F.lit(float(market.weighted_sales(settings.recent_half_life).sum()))
    long_run_share = F.try_divide("long_run", market_long_run)

    def compute_adjustment(series_sales: Column, market_sales: Column) -> Column:
        """Return period share over long-run share, shrunk towards 1 if few lines are expected."""
        expected_lines = F.col("lines") * F.try_divide(market_sales, market_long_run)
        share_ratio = F.try_divide(
            F.coalesce(series_sales, F.lit(0)), market_sales * long_run_share
        )
        credibility = F.try_divide(
            expected_lines, expected_lines + settings.credible_lines
        )
        return F.coalesce(1 + credibility * (share_ratio - 1), F.lit(1))

    weekday = F.col("weekday")
    share = (
        long_run_share
        * compute_adjustment(F.col("recent"), market_recent)
        * compute_adjustment(
            F.col("by_weekday")[weekday], F.lit(market_by_weekday.tolist())[weekday]
        )
    )
    return series_totals.withColumn(
        "weekday", F.expr("explode(sequence(0, 6))")
    ).select(*SERIES, "weekday", F.greatest(share, F.lit(0)).alias("share"))


def backtest(
    sales: DataFrame, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Hold out the end of the stable period and compare the forecast to a seasonal naive baseline.

    Returns one row per method, with total GMV and RMSE over all series and days.
    """
    sales_dates = collect_distinct_dates(sales, "order_date")
    horizon = settings.horizon
    as_of = (
        find_stable_period(sales_dates)[1] - timedelta(horizon) if sales_dates else None
    )
    days_ahead = F.datediff("order_date", F.lit(as_of).cast("date"))

    def get_lagged_sales(lag: int, alias: str) -> DataFrame:
        lagged_df = sales.select(*SERIES, (days_ahead + lag).alias("days_ahead"), "gmv")
        return lagged_df.where(
            F.col("days_ahead").between(1, horizon)
        ).withColumnRenamed("gmv", alias)

    comparison_df = (
        forecast_gmv(sales, as_of, settings)
        .select(*SERIES, "days_ahead", F.col("forecast_gmv").alias("forecast"))
        .unionByName(get_lagged_sales(0, "actual"), allowMissingColumns=True)
        .unionByName(get_lagged_sales(horizon, "repeat"), allowMissingColumns=True)
        .groupBy(*SERIES, "days_ahead")
        .agg(*(F.sum(name).alias(name) for name in ("actual", "forecast", "repeat")))
        .fillna(0.0)
    )
    return (
        comparison_df.unpivot("actual", ["forecast", "repeat"], "method", "predicted")
        .groupBy("method")
        .agg(
            F.count("*").alias("series_days"),
            F.sum("actual").alias("actual_gmv"),
            F.sum("predicted").alias("predicted_gmv"),
            F.expr("sqrt(avg(pow(predicted - actual, 2))) AS root_mean_squared_error"),
        )
    )
