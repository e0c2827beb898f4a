"""Test raw-layer loads and backfills of daily partitions, reference tables and FX rates."""

from datetime import date

import pytest

from ordermill.models.marts import LINE_FACT, ORDER_FACT
from ordermill.plans import backfill, landing, rates
from ordermill.sources.schemas import REFERENCE_TABLES
from ordermill.sources.store import Table
from ordermill.sources.warehouse import Warehouse
from tests.support.comparison import assert_rows, collect_sorted_rows
from tests.support.shop import CLEAN_DAYS, clean_shop, day_response, row, make_source

THURSDAY, FRIDAY, SATURDAY = map(date.fromisoformat, CLEAN_DAYS)


def make_failing_source(table, source, after=0):
    """Return a source that allows `after` reads of `table`, then raises OSError for that table."""
    read_attempts = []

    def read(name):
        read_attempts.append(name)
        if name == table and read_attempts.count(name) > after:
            raise OSError(f"{name} is unreachable")
        return source(name)

    return read


def test_daily_load_filters_orders_by_timestamp_string_prefix(spark, store):
    included = [
        "2017-01-05 00:00:00",
        "2017-01-05 23:59:59",
        "2017-01-05 noon",
        "2017-01-05",
    ]
    excluded = [
        "2017-01-04 23:59:59",
        "2017-01-06",
        " 2017-01-05",
        "05/01/2017",
        "",
        None,
    ]
    orders = [
        row("raw_orders", order_purchase_timestamp=ts) for ts in included + excluded
    ]
    landing.load_order_days(
        make_source(spark, {"raw_orders": orders}), store, [THURSDAY]
    )
    landed = store.read(landing.LANDED_ORDERS).select(
        "order_purchase_timestamp", "loaded_for_date"
    )
    assert_rows(landed, [(ts, THURSDAY) for ts in included])


def test_reload_overwrites_partition_even_when_source_is_empty(spark, store):
    source = make_source(spark, clean_shop())
    landing.load_order_days(source, store, [THURSDAY, FRIDAY, SATURDAY])
    landing.load_order_days(source, store, [THURSDAY])
    landing.load_order_days(
        make_source(spark, clean_shop() | {"raw_orders": []}), store, [FRIDAY]
    )
    assert_rows(
        landing.landed_counts(store.view()), [(THURSDAY, 2, 4), (SATURDAY, 2, 4)]
    )


def test_failed_order_items_load_leaves_orders_and_items_unchanged(spark, store):
    source = make_source(spark, clean_shop())
    landing.load_order_days(source, store, [THURSDAY])
    with pytest.raises(OSError, match="unreachable"):
        landing.load_order_days(
            make_failing_source("raw_order_items", source), store, [FRIDAY]
        )
    assert_rows(landing.landed_counts(store.view()), [(THURSDAY, 2, 4)])


def test_failed_reference_load_leaves_all_tables_unchanged(spark, store):
    shop = clean_shop()
    landing.load_reference_tables(make_source(spark, shop), store)
    with pytest.raises(OSError, match="unreachable"):
        landing.load_reference_tables(
            make_failing_source("raw_sellers", make_source(spark, {})), store
        )
    for table in REFERENCE_TABLES:
        assert_rows(store.read(Table(table)), shop[table])


def test_weekend_response_updates_friday_rate_and_empty_batch_is_noop(spark, store):
    shop = clean_shop() | {
        "raw_fx_responses": [
            day_response(1, "2017-01-06", "2017-01-06", 3.0),
            day_response(2, "2017-01-07", "2017-01-06", 4.0),
            day_response(3, "2017-01-08", "2017-01-06", None),
        ]
    }
    source = make_source(spark, shop)
    rates.import_rates(store, source("raw_fx_rates"))
    responses = source("raw_fx_responses")
    for batch, rejected_count in [
        (responses, 1),
        (responses, 1),
        (responses.limit(0), 0),
    ]:
        assert rates.load_rates(store, batch) == rejected_count
        rates_df = rates.stored_rates(store).select("rate_date", "brl_per_usd")
        assert_rows(rates_df, [(date(2017, 1, 2), 3), (FRIDAY, 4)])
    assert_rows(
        store.read(rates.UNUSABLE_RESPONSES).select("fetch_id", "reason"),
        [(3, "no_rate")],
    )


def test_chunked_and_overlapping_backfills_match_single_backfill(spark, warehouse):
    source = make_source(spark, clean_shop())
    baseline = Warehouse.open(spark)
    backfill.backfill(source, baseline, THURSDAY, SATURDAY)
    for start, end in [(THURSDAY, FRIDAY), (SATURDAY, SATURDAY), (FRIDAY, SATURDAY)]:
        backfill.backfill(source, warehouse, start, end)
    for fact in (ORDER_FACT, LINE_FACT):
        assert_rows(
            warehouse.marts.read(fact), collect_sorted_rows(baseline.marts.read(fact))
        )
    assert_rows(
        backfill.backfill_report(baseline, date(2017, 1, 4), FRIDAY),
        [
            (date(2017, 1, 4), 0, 0, None, None, None),
            (THURSDAY, 2, 4, 48, 24, 48),
            (FRIDAY, 2, 4, 48, 12, 48),
        ],
    )


def test_interrupted_backfill_resumes_without_reloading_completed_days(spark, store):
    source = make_source(spark, clean_shop())
    empty_day = date(2017, 1, 4)
    failing_source = make_failing_source("raw_order_items", source, after=1)
    with pytest.raises(OSError, match="unreachable"):
        backfill.resume_backfill(
            failing_source, store, empty_day, SATURDAY, days_per_step=2
        )
    completed_files = store.read(landing.LANDED_LINES).inputFiles()

    assert backfill.resume_backfill(source, store, empty_day, SATURDAY) == [
        FRIDAY,
        SATURDAY,
    ]
    assert backfill.resume_backfill(source, store, empty_day, SATURDAY) == []
    assert store.read(landing.LANDED_LINES, [THURSDAY]).inputFiles() == completed_files
    assert_rows(
        backfill.backfill_progress(store, empty_day, SATURDAY),
        [
            (empty_day, 1, 0, 0),
            (THURSDAY, 1, 2, 4),
            (FRIDAY, 2, 2, 4),
            (SATURDAY, 2, 2, 4),
        ],
    )
