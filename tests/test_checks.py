"""Test the failure count and status reported by each type of data quality check."""

import pytest

from ordermill.frames import create_local_dataframe
from ordermill.models.staging import Staging
from ordermill.quality import checks
from ordermill.quality.suites import DELIVERED_HAS_DATE, MARTS_SUITE, STAGING_SUITE
from tests.support.shop import row, make_source


def test_suites_contain_63_checks():
    check_counts = [
        sum(map(len, suite.values())) for suite in (STAGING_SUITE, MARTS_SUITE)
    ]
    assert check_counts == [25, 38]


@pytest.mark.parametrize(
    ("check", "failures"),
    [
        (checks.not_null("score"), 2),
        (checks.unique("score"), 1),
        (checks.accepted_values("score", [1, 5]), 1),
        (checks.in_set("score", [1, 5]), 5),
        (checks.between("score", 1, 5), 3),
        (checks.between("score", 5, None), 1),
        (checks.between("score", 1, 5).where("code = 'ab'"), 1),
        (checks.regex("code", "[a-z]{2}"), 3),
        (checks.relationships("score", "scale", "step"), 3),
        (checks.unique_proportion("score", 0.6, 0.6), 0),
        (checks.unique_proportion("score", 1, 1), 1),
        (checks.mean("score", 1, 5), 1),
        (checks.mean("score", 3, 3).where("score < 9"), 0),
        (checks.mean("score", 3, 3).where("score IS NULL"), 0),
        (checks.row_count(7, 7), 0),
        (checks.row_count(1).where("score > 9"), 1),
    ],
    ids=lambda value: getattr(value, "name", None),
)
def test_failure_count_matches_failing_rows(spark, check, failures):
    rows = [
        (1, "ab"),
        (5, "AB"),
        (9, "ab"),
        (9, "ab\n"),
        (9, "abc"),
        (None, None),
        (None, "ab"),
    ]
    models = {
        "reviews": create_local_dataframe(spark, rows, "score int, code string"),
        "scale": create_local_dataframe(spark, [(1,), (1,), (5,), (None,)], "step int"),
    }
    (result,) = checks.evaluate({"reviews": [check]}, models.get).collect()
    assert (result.failures, result.status) == (
        failures,
        "fail" if failures else "pass",
    )
    assert (
        check.offenders(models["reviews"], *map(models.get, check.needs)).count()
        == failures
    )


@pytest.mark.parametrize(
    ("undated", "status"), [(0, "pass"), (1, "warn"), (20, "warn"), (21, "fail")]
)
def test_missing_delivery_date_check_applies_warn_and_fail_thresholds(
    spark, undated, status
):
    statuses = ["shipped", "Delivered", None] + ["delivered"] * undated
    shop = {"raw_orders": [row("raw_orders", order_status=value) for value in statuses]}
    orders = Staging(spark, make_source(spark, shop)).orders
    (result,) = checks.evaluate(
        {"stg_orders": [DELIVERED_HAS_DATE]}, lambda _: orders
    ).collect()
    assert (result.failures, result.status) == (undated, status)
