"""Tests for streaming jobs under restarts, batch replays and out-of-order data."""

import os
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import batched
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from ordermill.models.staging import Staging
from ordermill.sources.store import Table, TableStore, Transaction
from ordermill.streaming import orders, payments, rates, reviews, statuses
from ordermill.streaming.runner import run_available_now, read_inbox, build_batch_writer
from tests.support.comparison import assert_rows, collect_sorted_rows
from tests.support.shop import (
    edge_case_shop,
    clean_shop,
    day_response,
    hex_id,
    row,
    make_source,
    write_rows,
)

THURSDAY = date(2017, 1, 5)
FRIDAY = date(2017, 1, 6)
THURSDAY_ORDER = hex_id("order 0")
FRIDAY_ORDER = hex_id("order 1")


class Inbox:
    """Streaming input directory for one raw table, read as one micro-batch per file."""

    def __init__(self, spark, folder: Path, table: str) -> None:
        self.spark = spark
        self.folder = folder / table
        self.table = table
        self.folder.mkdir()

    def put(self, *rows: tuple) -> None:
        file_index = len(list(self.folder.iterdir()))
        path = self.folder / f"{file_index}.parquet"
        write_rows(self.table, list(rows), path)
        os.utime(path, (1e9 + file_index, 1e9 + file_index))

    def stream(self):
        return read_inbox(self.spark, str(self.folder), self.table, files_per_batch=1)


@pytest.fixture
def inbox(spark, tmp_path):
    return lambda table: Inbox(spark, tmp_path, table)


@pytest.fixture
def staging(spark):
    return Staging(spark, make_source(spark, clean_shop()))


def delete_last_commit(store) -> None:
    """Delete the last checkpoint commit to simulate a crash just after a batch is written."""
    last_commit = max(Path(store.root).glob("_streams/*/commits/[0-9]*"))
    for file in last_commit.parent.glob(f"*{last_commit.name}*"):
        file.unlink()


def extract_time(day: int) -> datetime:
    return datetime(2017, 1, day, 3)


def extract(order_id, status, extracted_at, hours_late=1):
    return (
        order_id,
        status,
        None,
        extracted_at,
        extracted_at + timedelta(hours=hours_late),
    )


def test_retried_batch_is_written_exactly_once(inbox, store):
    source = inbox("raw_sellers")
    table = Table("sellers")
    attempts = []

    def append_and_fail_once(transaction, batch_df):
        transaction.append(table, batch_df.select("seller_id"))
        attempts.append(1)
        if len(attempts) == 1:
            raise OSError("executor lost")

    source.put(row("raw_sellers", seller_id="a"))
    with pytest.raises(StreamingQueryException, match="executor lost"):
        run_available_now(
            build_batch_writer(source.stream(), store, "sellers", append_and_fail_once)
        )
    run_available_now(
        build_batch_writer(source.stream(), store, "sellers", append_and_fail_once)
    )
    assert_rows(store.read(table), [("a",)])


def test_orders_are_written_once_to_date_partition_or_quarantine(inbox, store):
    def make_order(order_id, purchased_at):
        return row(
            "raw_orders", order_id=order_id, order_purchase_timestamp=purchased_at
        )

    source = inbox("raw_orders")
    source.put(
        make_order("a", "2017-01-06 10:00:00"),
        make_order("b", "2017-02-30"),
        make_order("c", None),
    )
    run_available_now(orders.land_orders(source.stream(), store))
    delete_last_commit(store)
    source.put(make_order("d", "2017-01-05 or so"), make_order("e", "2017-01-06"))
    run_available_now(orders.land_orders(source.stream(), store))
    counts_df = orders.landed_order_counts(store.view())
    assert_rows(counts_df, [(THURSDAY, 1, 1), (FRIDAY, 2, 2), (None, 2, 2)])


def test_line_fact_includes_late_arriving_items(inbox, staging, store):
    source = inbox("raw_order_items")
    for order_id in (FRIDAY_ORDER, THURSDAY_ORDER):
        line_item = (order_id, "1", hex_id("product"), None, None, "5", "1")
        source.put(line_item, row("raw_order_items"))
    run_available_now(orders.extend_line_fact(source.stream(), staging, store))
    assert_rows(
        orders.line_fact_totals(store.view()),
        [
            (THURSDAY, "books", 1, 6),
            (FRIDAY, "books", 1, 6),
            (None, "unknown", 2, None),
        ],
    )


def test_rate_upsert_ignores_stale_response(inbox, store):
    source = inbox("raw_fx_responses")
    source.put(day_response(2, "2017-01-07", "2017-01-06", 4.0))
    source.put(day_response(1, "2017-01-06", "2017-01-06", 3.0))
    run_available_now(rates.upsert_rates(source.stream(), store))
    assert_rows(rates.fetched_rates(store.view()).drop("fetched_at"), [(FRIDAY, 4, 2)])


def test_daily_gmv_converts_currency_after_aggregation(inbox, staging, store):
    source = inbox("raw_order_payments")
    for _ in range(2):
        source.put(
            (THURSDAY_ORDER, "1", "boleto", "1", "1.00"),
            ("stray", "1", "boleto", "1", "9"),
        )
    run_available_now(payments.track_daily_gmv(source.stream(), staging, store))
    assert_rows(store.read(payments.DAILY_GMV), [(THURSDAY, 2, 2, Decimal("0.67"))])


def test_invalid_payment_is_quarantined_once_with_raw_values(inbox, staging, store):
    source = inbox("raw_order_payments")
    invalid_payment = ("stray", "1", "cheque", "3x", "12,50")
    source.put((THURSDAY_ORDER, "1", "boleto", "1", "100000.004"))
    source.put(invalid_payment)
    run_available_now(payments.monitor_payments(source.stream(), staging, store))

    failed_checks = ["order_exists", "value_not_null", "type_in_set"]
    assert_rows(
        store.read(payments.ACCEPTED_PAYMENTS),
        [(THURSDAY_ORDER, 1, "boleto", 1, 100_000)],
    )
    assert_rows(
        store.read(payments.QUARANTINED_PAYMENTS), [(*invalid_payment, failed_checks)]
    )
    assert_rows(
        payments.payment_check_status(store.view()),
        [(name, 2, 1, "fail") for name in [*failed_checks, "any"]]
        + [(name, 2, 0, "pass") for name in ["order_id_not_null", "value_between"]],
    )


def test_late_extract_updates_only_first_seen_timestamp(inbox, store):
    source = inbox("raw_order_extracts")
    earlier_time = datetime(2016, 12, 1)
    source.put(
        extract("a", "shipped", extract_time(2)),
        extract("b", "created", extract_time(2)),
    )
    source.put(
        extract("a", "unavailable", earlier_time), extract("b", None, extract_time(3))
    )
    run_available_now(statuses.track_current_status(source.stream(), store))
    assert_rows(
        statuses.current_statuses(store.view()).drop("purchased_at"),
        [
            ("a", "shipped", earlier_time, extract_time(2)),
            ("b", None, extract_time(2), extract_time(3)),
        ],
    )


def test_status_changes_are_numbered_across_batches_and_skip_stale_rows(inbox, store):
    source = inbox("raw_order_extracts")
    source.put(
        extract("a", None, extract_time(1)), extract("a", "created", extract_time(2))
    )
    source.put(extract("a", "created", extract_time(4)))
    source.put(
        extract("a", "approved", extract_time(3), 30),
        extract("a", "shipped", extract_time(5)),
    )
    run_available_now(statuses.emit_status_changes(source.stream(), store))
    assert_rows(
        store.read(statuses.STATUS_CHANGES).drop("order_id", "received_at"),
        [
            (1, extract_time(1), None, None),
            (2, extract_time(2), None, "created"),
            (3, extract_time(5), "created", "shipped"),
        ],
    )


def test_daily_counts_deduplicate_without_dropping_on_time_rows(inbox, store):
    source = inbox("raw_order_extracts")
    future_time = datetime(2030, 1, 1)
    source.put(
        extract("a", None, extract_time(1)),
        ("fast clock", "created", None, future_time, extract_time(2)),
    )
    source.put(
        extract("b", "created", extract_time(4), 0),
        extract("too late", None, extract_time(1), 72.01),
    )
    run_available_now(statuses.count_daily_statuses(source.stream(), store))
    delete_last_commit(store)
    source.put(
        extract("a", "", extract_time(1), 72), extract("c", None, extract_time(1), 72)
    )
    run_available_now(statuses.count_daily_statuses(source.stream(), store))

    assert_rows(
        store.read(statuses.DAILY_STATUS_COUNTS),
        [
            (extract_time(1).date(), None, 2),
            (extract_time(4).date(), "created", 1),
            (future_time.date(), "created", 1),
        ],
    )
    assert_rows(
        store.read(statuses.TOO_LATE_EXTRACTS).select("order_id"), [("too late",)]
    )


def test_on_time_row_is_counted_regardless_of_processing_delay(inbox, store):
    source = inbox("raw_order_extracts")
    source.put(
        extract("a", "created", extract_time(1)),
        extract("a", "shipped", extract_time(20)),
    )
    source.put(extract("a", "delivered", extract_time(30)))
    source.put(
        extract("a", "created", extract_time(1)),
        extract("b", "created", extract_time(1)),
    )
    run_available_now(statuses.count_daily_statuses(source.stream(), store))
    counts_df = store.read(statuses.DAILY_STATUS_COUNTS).drop("extract_date")
    assert_rows(counts_df, [("created", 2), ("shipped", 1), ("delivered", 1)])


def test_status_changes_handle_empty_batches_duplicates_and_missing_ids(inbox, store):
    source = inbox("raw_order_extracts")
    source.put()
    source.put(
        *[extract("a", "", extract_time(1))] * 2,
        extract(None, "created", extract_time(1)),
    )
    source.put(
        extract("a", None, extract_time(2)),
        extract("a", "approved", extract_time(2)),
        extract("", "shipped", extract_time(2)),
    )
    run_available_now(statuses.emit_status_changes(source.stream(), store))
    assert_rows(
        store.read(statuses.STATUS_CHANGES).drop("received_at"),
        [
            ("a", 1, extract_time(1), None, None),
            ("a", 2, extract_time(2), None, "approved"),
            (None, 1, extract_time(1), None, "created"),
            (None, 2, extract_time(2), "created", "shipped"),
        ],
    )


def test_first_status_change_batch_writes_one_state_file_per_small_partition(
    inbox, store
):
    source = inbox("raw_order_extracts")
    source.put(
        *(extract(f"order {n}", "created", extract_time(1 + n % 2)) for n in range(100))
    )
    run_available_now(statuses.emit_status_changes(source.stream(), store))
    assert len(store.read(statuses.LAST_REPORTED).inputFiles()) == 2


def test_status_changes_are_written_before_state_update(inbox, store, monkeypatch):
    source = inbox("raw_order_extracts")
    original_replace_days = Transaction.replace_days
    changes_written_before = {}
    source.put(extract("a", "created", extract_time(1)))

    def spy_replace_days(transaction, table, df, days):
        changes_written_before[table] = statuses.STATUS_CHANGES in transaction
        original_replace_days(transaction, table, df, days)

    monkeypatch.setattr(Transaction, "replace_days", spy_replace_days)
    run_available_now(statuses.emit_status_changes(source.stream(), store))
    assert changes_written_before[statuses.LAST_REPORTED]


@pytest.mark.parametrize(
    "job", [statuses.track_current_status, statuses.emit_status_changes]
)
def test_batch_reads_only_affected_date_partitions(inbox, store, job, monkeypatch):
    source = inbox("raw_order_extracts")
    original_read = Transaction.read
    days_read = []
    source.put(
        *(extract(f"order {day}", "created", extract_time(day)) for day in range(1, 9))
    )
    source.put(extract("order 3", "shipped", extract_time(20)))

    def spy_read(transaction, table, days=None):
        days_read.append(days)
        return original_read(transaction, table, days)

    monkeypatch.setattr(Transaction, "read", spy_read)
    run_available_now(job(source.stream(), store))
    assert days_read == [{extract_time(3).date(), extract_time(20).date()}]


@pytest.mark.parametrize("ahead", ["raw_orders", "raw_order_reviews"])
def test_reviews_join_to_orders_regardless_of_arrival_order(inbox, store, ahead):
    purchased_at = datetime(2016, 12, 31, 12)
    window_end = purchased_at + timedelta(60)

    def make_review(order_id, answered_at):
        return row(
            "raw_order_reviews",
            order_id=order_id,
            review_answer_timestamp=str(answered_at),
        )

    rows_by_table = {
        "raw_orders": [
            row(
                "raw_orders",
                order_id=order_id,
                order_purchase_timestamp=str(purchased_at),
            )
            for order_id in "abc"
        ],
        "raw_order_reviews": [
            make_review("a", purchased_at),
            make_review("a", window_end),
            make_review("b", window_end + timedelta(seconds=1)),
            make_review("b", purchased_at - timedelta(seconds=1)),
            make_review("stray", purchased_at),
        ],
    }
    sources = {table: inbox(table) for table in rows_by_table}
    for table in [ahead, *set(rows_by_table) - {ahead}, "raw_order_reviews"]:
        sources[table].put(*rows_by_table[table])
        run_available_now(
            reviews.match_reviews(
                *(source.stream() for source in sources.values()), store
            )
        )

    outcomes_df = reviews.review_outcomes(store.view()).select(
        "order_id", "answered_at"
    )
    assert_rows(
        outcomes_df, [("a", purchased_at), ("a", window_end), ("b", None), ("c", None)]
    )


def run_status_streams(source, store):
    """Run the three status streams and return the sorted rows of each output table."""
    jobs = (
        statuses.track_current_status,
        statuses.emit_status_changes,
        statuses.count_daily_statuses,
    )
    run_available_now(*(job(source.stream(), store) for job in jobs))
    tables = (
        statuses.CURRENT_STATUS,
        statuses.STATUS_CHANGES,
        statuses.DAILY_STATUS_COUNTS,
    )
    return [
        collect_sorted_rows(store.read(table))
        for table in (*tables, statuses.TOO_LATE_EXTRACTS)
    ]


def test_status_streams_do_not_depend_on_batch_sizes(spark, tmp_path_factory):
    extracts = edge_case_shop(orders=40)["raw_order_extracts"]
    arrival_times = sorted({received_at for *_, received_at in extracts})
    results = []
    for times_per_batch in (len(arrival_times), len(arrival_times) // 7):
        source = Inbox(spark, tmp_path_factory.mktemp("inbox"), "raw_order_extracts")
        for batch_times in batched(arrival_times, times_per_batch):
            source.put(*(record for record in extracts if record[-1] in batch_times))
        results.append(run_status_streams(source, TableStore.scratch(spark)))
    assert all(results[0])
    assert results[0] == results[1]
