"""Test the daily pipeline run and its quality-gated model build."""

from datetime import date, datetime
from unittest.mock import Mock

import pytest

from ordermill.models.marts import LINE_FACT, MARTS
from ordermill.models.staging import Staging
from ordermill.models.status_history import ORDER_STATUS_SNAPSHOT
from ordermill.plans import gate
from ordermill.plans.daily import run_day
from ordermill.plans.gate import CHECK_RESULTS, build_models
from ordermill.plans.landing import load_order_days
from ordermill.plans.retry import RetryPolicy
from ordermill.sources.exports import export_source
from tests.support.comparison import assert_rows
from tests.support.shop import (
    CLEAN_DAYS,
    clean_shop,
    hex_id,
    row,
    make_source,
    write_exports,
)

THURSDAY, FRIDAY, _ = map(date.fromisoformat, CLEAN_DAYS)
IMMEDIATE_RETRY = RetryPolicy(pause_seconds=0)


def make_flaky_source(source, table, failures):
    """Return a source whose first `failures` reads of `table` fail, and that table's read log."""
    read_attempts = []

    def read(name):
        if name == table:
            read_attempts.append(name)
            if len(read_attempts) <= failures:
                raise OSError(f"{name} is unreachable")
        return source(name)

    return read, read_attempts


def test_daily_runs_accumulate_and_retries_and_reruns_are_idempotent(
    spark, warehouse, tmp_path
):
    shop = clean_shop()
    exports = export_source(spark, write_exports(shop, tmp_path / "thursday"))
    run_day(exports, warehouse, THURSDAY)

    order_id, customer_id, _, *timestamps = shop["raw_orders"][0]
    shop["raw_orders"][0] = (order_id, customer_id, "canceled", *timestamps)
    exports = export_source(spark, write_exports(shop, tmp_path / "friday"))
    load_order_days(exports, warehouse.raw, [THURSDAY])
    for hour in (0, 1):
        source, read_attempts = make_flaky_source(
            exports, "raw_order_items", failures=2
        )
        results = run_day(
            source,
            warehouse,
            FRIDAY,
            run_at=datetime(2017, 1, 7, hour),
            retry=IMMEDIATE_RETRY,
        )
        counts = {
            result.model: result.row_count
            for result in results
            if result.status == "pass"
        }
        assert (len(read_attempts), len(counts)) == (3, 20)
        assert (
            counts["fct_orders"],
            counts["fct_order_items"],
            counts["stg_fx_rates"],
        ) == (4, 8, 2)

    assert warehouse.marts.view().days(LINE_FACT) == {THURSDAY, FRIDAY}
    assert warehouse.audit.read(CHECK_RESULTS).count() == 3 * 63
    history = ORDER_STATUS_SNAPSHOT.read(warehouse.snapshots.view())
    versions = history.where(history.order_id == order_id)
    assert_rows(
        versions.select("valid_from", "valid_to", "order_status"),
        [
            (datetime(2017, 1, 6), datetime(2017, 1, 7), "delivered"),
            (datetime(2017, 1, 7), None, "canceled"),
        ],
    )


def test_failed_check_blocks_only_downstream_models_and_warning_blocks_none(
    spark, warehouse
):
    shop = clean_shop()
    shop["raw_sellers"] *= 2
    shop["raw_order_payments"] *= 2
    shop["raw_orders"].append(
        (hex_id("odd one"), "no account", "delivered", *[None] * 5)
    )
    results = build_models(Staging(spark, make_source(spark, shop)), warehouse)

    assert {
        r.model: (r.status, r.failed_checks) for r in results if r.status != "pass"
    } == {
        "stg_orders": ("warn", 0),
        "stg_sellers": ("fail", 1),
        "dim_sellers": ("skipped", None),
        "fct_payments": ("fail", 1),
        "fct_orders": ("fail", 1),
    }
    stored_tables = {table.name for table in warehouse.marts.view().tables()}
    assert stored_tables == set(MARTS) - {"dim_sellers"}


def test_independent_models_finish_before_error_is_raised(spark, warehouse):
    source, read_attempts = make_flaky_source(
        make_source(spark, clean_shop()), "raw_orders", failures=99
    )
    with pytest.raises(OSError, match="unreachable"):
        build_models(Staging(spark, source), warehouse, retry=IMMEDIATE_RETRY)
    assert len(read_attempts) == 3
    stored_tables = {table.name for table in warehouse.marts.view().tables()}
    assert stored_tables == set(MARTS) - {"fct_orders", "fct_order_items"}
    assert warehouse.audit.read(CHECK_RESULTS).count() == 63 - 6 - 9 - 5


def test_build_opens_each_raw_table_once(spark, warehouse):
    source = Mock(wraps=make_source(spark, clean_shop()))
    results = build_models(Staging(spark, source), warehouse)
    assert {result.status for result in results} == {"pass"}
    assert source.call_count == len({call.args for call in source.call_args_list}) == 10


@pytest.mark.parametrize("copies", [0, 2])
def test_model_without_checks_reuses_row_count_from_landing(
    spark, warehouse, tmp_path, monkeypatch, copies
):
    # Synthetic geolocation rows with missing or unparseable values.
    points = [
        row("raw_geolocation"),
        ("",) * 5,
        ("01001", "north", "", None, "SP"),
    ] * copies
    shop = {**clean_shop(), "raw_geolocation": points}
    exports = export_source(spark, write_exports(shop, tmp_path / "exports"))
    evaluate_spy = Mock(wraps=gate.evaluate)
    monkeypatch.setattr(gate, "evaluate", evaluate_spy)
    results = {result.model: result for result in run_day(exports, warehouse, THURSDAY)}

    assert results["stg_geolocation"] == gate.ModelResult(
        "stg_geolocation", len(points)
    )
    assert Staging.landed(warehouse.raw).geolocation.count() == len(points)
    scanned_models = {
        model for call in evaluate_spy.call_args_list for model in call.args[0]
    }
    assert scanned_models == set(results) - {"stg_geolocation"}
