"""Test the CLI end to end, from CSV exports to query results."""

from datetime import date, datetime
from itertools import count

import duckdb
import pytest

from ordermill.catalog import QUERIES
from ordermill.cli import CHECK_FAILED, main
from ordermill.models.marts import MARTS
from ordermill.sources.schemas import raw_schema
from ordermill.streaming.jobs import STREAM_JOBS
from tests.support.comparison import assert_rows, collect_sorted_rows
from tests.support.shop import (
    CLEAN_DAYS,
    clean_shop,
    day_response,
    hex_id,
    row,
    write_exports,
    write_rows,
)

THURSDAY, FRIDAY, SATURDAY = CLEAN_DAYS


@pytest.fixture
def run(spark, warehouse):
    """Run a command on the warehouse and return its exit status."""
    return lambda command, *args: main(
        [command, warehouse.root, *map(str, args)], spark
    )


@pytest.fixture
def result_of(spark, run, tmp_path):
    """Run a command, assert that it exits with `status`, and return its output as a DataFrame."""
    output_ids = count()

    def run_and_read_output(*args, status=0):
        output_path = tmp_path / f"result-{next(output_ids)}"
        assert run(*args, "--output", output_path) == status
        return spark.read.parquet(str(output_path))

    return run_and_read_output


def test_out_of_order_daily_run_is_repaired_and_reported(run, result_of, tmp_path):
    exports = write_exports(clean_shop(), tmp_path / "exports")
    assert run("backfill", FRIDAY, SATURDAY, "--exports", exports) == 0
    assert run("run-day", THURSDAY, "--exports", exports) == 0
    assert_rows(result_of("repair"), [(date.fromisoformat(THURSDAY), 0, 4, None, 48)])

    cards = result_of("dashboard").where(
        "card IN ('card_total_gmv', 'card_top_categories')"
    )
    assert_rows(cards.select("label", "value"), [(None, 144), ("books", 144)])
    assert_rows(result_of("query", "card_total_orders"), [(6,)])
    statement = """SELECT count(*), sum(price) FROM fct_order_items
                   JOIN stg_orders USING (order_id) JOIN order_status_snapshot USING (order_id)"""
    assert_rows(result_of("sql", statement), [(12, 120)])


def test_full_refresh_loads_days_below_high_water_mark(run, result_of, tmp_path):
    exports = write_exports(clean_shop(), tmp_path / "exports")
    assert run("backfill", FRIDAY, FRIDAY, "--exports", exports) == 0
    assert run("land", THURSDAY, THURSDAY, "--exports", exports) == 0
    report = result_of("build", "--full-refresh").where("model = 'fct_order_items'")
    assert_rows(report, [("fct_order_items", "pass", 8, 0)])


def test_failed_check_sets_exit_status_and_reports_failing_rows(
    run, result_of, tmp_path
):
    shop = clean_shop()
    shop["raw_sellers"] *= 3
    exports = write_exports(shop, tmp_path / "exports")
    report = result_of("run-day", THURSDAY, "--exports", exports, status=CHECK_FAILED)
    assert_rows(
        report.where("status <> 'pass'"),
        [("stg_sellers", "fail", 3, 1), ("dim_sellers", "skipped", None, None)],
    )
    assert_rows(
        result_of("offenders", "stg_sellers.seller_id.unique"), [(hex_id("seller"), 3)]
    )

    assert run("refresh", "dim_sellers") == 0
    assert result_of("sql", "TABLE dim_sellers").count() == 3


def test_streamed_csv_payments_join_landed_orders_and_rates(
    run, result_of, tmp_path, capsys
):
    shop, inbox = clean_shop(), tmp_path / "inbox"
    exports = write_exports(shop, tmp_path / "exports")
    assert run("land", THURSDAY, THURSDAY, "--exports", exports) == 0
    assert run("load-rates", f"{exports}/raw_fx_responses.json") == 0

    (inbox / "raw_order_payments").mkdir(parents=True)
    header = ",".join(raw_schema("raw_order_payments").names)
    for batch_id in range(2):
        record = f"{hex_id('order 0')},{batch_id},boleto,1,5.00"
        (inbox / "raw_order_payments" / f"{batch_id}.csv").write_text(
            f"{header}\n{record}\n"
        )
        assert run("stream", "daily-gmv", "--inbox", inbox, "--format", "csv") == 0

    capsys.readouterr()
    assert run("tidy", "--compact", "daily_gmv") == 0
    # The second batch superseded the first batch's directory, so there is nothing to compact.
    assert capsys.readouterr().out.count("/marts/daily_gmv/") == 1
    assert_rows(
        result_of("sql", "TABLE daily_gmv"), [(date.fromisoformat(THURSDAY), 2, 10, 5)]
    )


def test_backfill_output_is_queryable_by_dashboard_and_duckdb(
    run, result_of, spark, tmp_path
):
    exports = write_exports(clean_shop(), tmp_path / "exports")
    converted = f"{tmp_path}/converted"
    assert main(["convert", converted, "--exports", exports], spark) == 0
    for start, end in [(SATURDAY, SATURDAY), (THURSDAY, FRIDAY)]:
        report = result_of("backfill", start, end, "--exports", converted, "--parquet")
        assert_rows(report.groupBy("status").count(), [("pass", 20)])
    cards = result_of("dashboard").where(
        "card IN ('card_total_orders', 'card_top_categories')"
    )
    assert_rows(cards.select("label", "value"), [(None, 6), ("books", 144)])

    assert run("export", tmp_path / "plain") == 0
    assert {table_dir.name for table_dir in (tmp_path / "plain").iterdir()} == set(
        MARTS
    )
    query = f"SELECT count(*), max(order_date) FROM '{tmp_path}/plain/fct_order_items/*.parquet'"
    assert duckdb.sql(query).fetchall() == [(12, date.fromisoformat(SATURDAY))]

    forecast = result_of("query", "daily_gmv_forecast", "--as-of", FRIDAY).where(
        "days_ahead = 1"
    )
    assert_rows(forecast.select("forecast_date"), [(date.fromisoformat(SATURDAY),)])


def test_streamed_rates_and_merged_reviews_propagate_to_order_fact(
    run, result_of, tmp_path
):
    shop, inbox = clean_shop(), tmp_path / "inbox"
    exports = write_exports(shop, tmp_path / "exports")
    assert run("run-day", THURSDAY, "--exports", exports) == 0
    gmv_command = ("query", "gmv_by_category_state_month")
    assert_rows(result_of(*gmv_command).select("gmv_usd"), [(24.0,)])

    stream_inputs = {
        "raw_fx_responses": [day_response(9, THURSDAY, THURSDAY, 6.0)],
        "raw_orders": [shop["raw_orders"][1]],
    }
    for table, rows in stream_inputs.items():
        (inbox / table).mkdir(parents=True)
        write_rows(table, rows, inbox / table / "0.parquet")
    assert run("stream", "rates", "land-orders", "--inbox", inbox) == 0
    assert_rows(result_of(*gmv_command).select("gmv_usd"), [(8.0,)])

    review = row(
        "raw_order_reviews", review_id="r", order_id=hex_id("order 0"), review_score="5"
    )
    late = write_exports({"raw_order_reviews": [review]}, tmp_path / "late")
    scores = [
        (hex_id(f"order {number}"), score) for number, score in [(0, 5), (1, 4), (3, 4)]
    ]
    for command in [
        ("merge-reviews", late),
        ("merge-reviews", late),
        ("refresh", "fct_orders"),
    ]:
        assert run(*command) == 0
        assert_rows(
            result_of("sql", "SELECT order_id, review_score FROM fct_orders"), scores
        )
    assert result_of("sql", "TABLE stg_order_reviews").count() == 7


def test_refresh_raises_and_writes_no_marts_when_raw_table_is_missing(run, warehouse):
    with pytest.raises(LookupError, match="no table raw_sellers"):
        run("refresh", "dim_sellers")
    assert warehouse.marts.view().tables() == []


def test_status_reports_read_stored_history(run, result_of, tmp_path):
    for day, status in [(1, "created"), (4, "shipped")]:
        extracted_at = datetime(2017, 1, day)
        path = tmp_path / f"{day}.parquet"
        write_rows(
            "raw_order_extracts",
            [("a", status, None, extracted_at, extracted_at)],
            path,
        )
        assert run("merge-extracts", path) == 0
    transitions = result_of("query", "order_status_transitions")
    assert_rows(transitions, [("created", "shipped", 1, 1, 3.0, 3.0)])


def test_status_reports_match_raw_queries_after_daily_run_and_late_extracts(
    spark, run, result_of, small_dir, tmp_path
):
    run("run-day", THURSDAY, "--exports", small_dir, "--parquet")
    extracts = spark.read.parquet(f"{small_dir}/raw_order_extracts.parquet")
    is_on_time = "received_at < extracted_at + INTERVAL 1 DAY"
    for batch_id, condition in enumerate([is_on_time, f"NOT {is_on_time}"]):
        extracts.where(condition).write.parquet(f"{tmp_path}/{batch_id}")
        assert run("merge-extracts", f"{tmp_path}/{batch_id}") == 0
    for name in (
        "order_status_at_review",
        "order_status_transitions",
        "order_backlog_daily",
    ):
        assert_rows(
            result_of("query", name),
            collect_sorted_rows(QUERIES[name](spark, small_dir)),
        )


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_stream_job_starts_with_empty_input_directory(run, tmp_path, job):
    for table in clean_shop():
        (tmp_path / table).mkdir()
    assert run("stream", job, "--inbox", tmp_path) == 0
