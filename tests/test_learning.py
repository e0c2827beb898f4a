"""Test the ML models for holdout accuracy, data leakage, and insufficient training data."""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from ordermill.frames import create_local_dataframe
from ordermill.learning import forecast, queries
from ordermill.sql_definitions import sql_definitions
from tests.support.comparison import assert_rows, connect_duckdb, collect_sorted_rows
from tests.support.shop import edge_case_shop, clean_shop, write_shop


def query_order_fact(data_dir, columns, condition):
    with connect_duckdb(data_dir) as connection:
        fact_sql = sql_definitions()["fct_orders"]
        return connection.sql(
            f"SELECT {columns} FROM ({fact_sql}) WHERE {condition}"
        ).fetchall()


def test_review_score_coefficients_match_least_squares_solution(spark, data_dir):
    columns = (
        "review_score, 1, delivery_days, delivery_vs_estimate_days > 0, item_count"
    )
    not_null_filter = (
        "review_score + delivery_days + delivery_vs_estimate_days IS NOT NULL"
    )
    rows = np.array(query_order_fact(data_dir, columns, not_null_filter), dtype=float)
    scores = rows[:, 0]
    coefficients, (residual,), *_ = np.linalg.lstsq(rows[:, 1:], scores)
    r_squared = float(1 - residual / (len(rows) * scores.var()))
    terms = ["intercept", "delivery_days", "is_late", "item_count"]
    assert_rows(
        queries.review_score_drivers(spark, data_dir),
        [
            (*pair, len(rows), r_squared)
            for pair in zip(terms, coefficients.tolist(), strict=True)
        ],
    )


def test_low_review_risk_meets_auc_and_calibration_thresholds_on_holdout(
    spark, medium_dir
):
    scored = queries.low_review_risk(spark, medium_dir).toPandas()
    holdout_orders = query_order_fact(
        medium_dir, "order_id", "order_date >= '2018-07-01' AND delivery_days NOT NULL"
    )
    assert sorted(scored.order_id) == sorted(order_id for (order_id,) in holdout_orders)
    assert scored.risk.between(0, 1).all()

    labelled = scored.dropna().astype({"is_low": bool})
    pos, neg = (
        labelled.risk[labelled.is_low == label].to_numpy() for label in (True, False)
    )
    assert (pos[:, None] > neg).mean() >= 0.6
    assert abs(labelled.risk.mean() - labelled.is_low.mean()) <= 0.06


def test_delivery_model_beats_median_baseline_on_holdout(spark, medium_dir):
    predictions = queries.delivery_days_model(spark, medium_dir).toPandas()
    holdout_orders = query_order_fact(
        medium_dir, "order_id", "order_date >= '2018-07-01'"
    )
    assert sorted(predictions.order_id) == sorted(
        order_id for (order_id,) in holdout_orders
    )
    assert predictions.predicted_days.between(0, 365).all()

    ((median,),) = query_order_fact(
        medium_dir,
        "median(delivery_days)",
        """delivery_days BETWEEN 0 AND 365
           AND purchased_at + to_seconds(delivery_days * 86400) < '2018-07-01'""",
    )
    valid_df = predictions[predictions.actual_days.between(0, 365)]
    mae = (valid_df.predicted_days - valid_df.actual_days).abs().mean()
    assert mae <= 0.95 * (median - valid_df.actual_days).abs().mean()


def test_holdout_labels_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path_factory
):
    shop = edge_case_shop()
    holdout_ids = {
        order
        for (order,) in query_order_fact(
            awkward_dir, "order_id", "order_date >= '2018-07-02'"
        )
    }

    reviews = [
        review for review in shop["raw_order_reviews"] if review[1] not in holdout_ids
    ]
    unreviewed = write_shop(
        shop | {"raw_order_reviews": reviews}, tmp_path_factory.mktemp("shop")
    )
    risks = (
        queries.low_review_risk(spark, d).drop("is_low")
        for d in (awkward_dir, unreviewed)
    )
    assert_rows(next(risks), collect_sorted_rows(next(risks)))

    orders = [
        (
            (*order[:2], None, order[3], None, None, None, order[7])
            if order[0] in holdout_ids
            else order
        )
        for order in shop["raw_orders"]
    ]
    unshipped = write_shop(
        shop | {"raw_orders": orders}, tmp_path_factory.mktemp("shop")
    )
    delivery_predictions = (
        queries.delivery_days_model(spark, d).drop("actual_days")
        for d in (awkward_dir, unshipped)
    )
    assert_rows(
        next(delivery_predictions), collect_sorted_rows(next(delivery_predictions))
    )


def test_models_use_fallback_predictions_without_training_data(spark, tmp_path):
    shop_dir = write_shop(clean_shop(), tmp_path)
    cutoff = date(2017, 1, 1)
    assert {
        row.risk for row in queries.low_review_risk(spark, shop_dir, cutoff).collect()
    } == {0.5}
    predictions = queries.delivery_days_model(spark, shop_dir, cutoff).collect()
    assert {math.ceil(row.predicted_days) for row in predictions} == {13, 14, 15}


@pytest.mark.parametrize(
    "query",
    [
        queries.low_review_risk,
        queries.delivery_days_model,
        queries.delivery_zone_clusters,
        queries.daily_gmv_forecast,
        queries.daily_gmv_forecast_backtest,
    ],
)
def test_empty_input_returns_no_predictions(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


@pytest.mark.parametrize("data_dir", ["medium_dir", "awkward_dir"], indirect=True)
def test_zone_clusters_converge_and_cost_no_more_than_initial_centroids(
    spark, data_dir
):
    zones = queries.delivery_zone_clusters(spark, data_dir).toPandas()
    zones = zones.sort_values(
        ["account_count", "zip_code_prefix"], ascending=[False, True]
    )
    points = zones[["latitude", "longitude"]].to_numpy()
    weights = zones.account_count.to_numpy()
    centroids = zones[["zone_latitude", "zone_longitude"]].to_numpy()

    def min_squared_distance(candidate_centroids):
        return ((points[:, None] - candidate_centroids) ** 2).sum(axis=2).min(axis=1)

    squared_distances = ((points - centroids) ** 2).sum(axis=1)
    assert set(zones.zone_id) == set(range(8))
    assert squared_distances == pytest.approx(
        min_squared_distance(np.unique(centroids, axis=0))
    )
    assert weights @ squared_distances <= weights @ min_squared_distance(points[:8])
    for zone_id in range(8):
        mask = zones.zone_id.to_numpy() == zone_id
        assert (
            math.dist(np.average(points[mask], 0, weights[mask]), centroids[mask][0])
            <= 0.05
        )


def test_forecast_beats_seasonal_naive_baseline(spark, large_dir):
    backtest = queries.daily_gmv_forecast_backtest(spark, large_dir)
    metrics_by_method = {row.method: row for row in backtest.collect()}
    fitted = metrics_by_method["forecast"]
    naive = metrics_by_method["repeat"]
    assert fitted.root_mean_squared_error < 0.8 * naive.root_mean_squared_error
    assert fitted.predicted_gmv == pytest.approx(fitted.actual_gmv, rel=0.15)


def test_forecast_captures_trend_and_weekly_seasonality_and_ignores_outlier(spark):
    start_date, history_days = date(2018, 1, 1), 280

    def baseline_gmv(category, day):
        weekend_factor = 3 if category == "toys" and day.weekday() >= 5 else 1
        return (1_000 + 2 * (day - start_date).days) * weekend_factor

    days = [start_date + timedelta(offset) for offset in range(history_days)]
    sales = [
        (
            day,
            None,
            category,
            10_000,
            baseline_gmv(category, day) * (25.0 if day == days[-3] else 1.0),
        )
        for day in days
        for category in ("toys", "books")
    ]
    schema = "order_date date, customer_state string, product_category string"
    sales_df = create_local_dataframe(
        spark, sales, f"{schema}, line_count int, gmv double"
    )
    rows = forecast.forecast_gmv(sales_df).collect()

    assert sorted({row.forecast_date for row in rows}) == list(
        pd.date_range(days[-1], periods=29)[1:].date
    )
    assert len(rows) == 2 * 28
    for row in rows:
        expected = baseline_gmv(row.product_category, row.forecast_date)
        assert row.forecast_gmv == pytest.approx(expected, rel=0.05)


@pytest.mark.parametrize(
    "stray", [date(1, 1, 1), date(2018, 9, 1), date(2081, 1, 1), date.max]
)
def test_outlier_date_does_not_affect_forecast(spark, stray, caplog):
    days = [date(2018, 1, 1) + timedelta(offset) for offset in range(100)]
    schema = "order_date date, customer_state string, product_category string"
    rows = [(day, "AA", "toys", 5, 100.0) for day in [*days, stray]]
    sales_df = create_local_dataframe(
        spark, rows, f"{schema}, line_count int, gmv double"
    )
    assert_rows(
        forecast.forecast_gmv(sales_df).select("forecast_date", "forecast_gmv"),
        [(days[-1] + timedelta(days_ahead), 100.0) for days_ahead in range(1, 29)],
    )
    assert (str(stray) in caplog.text) == (stray > days[-1])
    assert_rows(forecast.backtest(sales_df).select("actual_gmv"), [(2_800.0,)] * 2)


def test_backtest_actuals_include_out_of_range_amounts(spark, tmp_path):
    shop = clean_shop()
    base_fields = shop["raw_order_items"][0][:5]
    shop["raw_order_items"] += [
        (*base_fields, "250000", "1"),
        (*base_fields, "-5", "0"),
    ]
    backtest = queries.daily_gmv_forecast_backtest(spark, write_shop(shop, tmp_path))
    assert_rows(backtest.select("actual_gmv"), [(12 * 12 + 250_001 - 5.0,)] * 2)
