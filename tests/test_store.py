"""Tests for the table store and the shared scratch directory."""

import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ordermill.frames import create_local_dataframe
from ordermill.plans.upkeep import compact, unused_folders
from ordermill.sources.scratch import materialize, materialize_job, shared_folder
from ordermill.sources.store import ConcurrentWriteError, Table, TableStore
from tests.support.comparison import assert_rows

PLAIN = Table("plain")
DAILY = Table("daily", partition_by="day")
MONDAY = date(2017, 1, 2)
TUESDAY = date(2017, 1, 3)


@pytest.fixture
def frame(spark):
    return lambda *rows: create_local_dataframe(spark, rows, "day date, id string")


def test_reopened_store_preserves_rows_and_column_order(spark, store, frame):
    rows = [(MONDAY, "a"), (MONDAY, "a"), (None, "b"), (date(1, 1, 1), None)]
    store.replace(DAILY, frame(*rows))
    reopened_store = TableStore(spark, store.root)
    assert_rows(reopened_store.read(DAILY), rows)
    assert_rows(reopened_store.read(DAILY, [None, TUESDAY]), [(None, "b")])
    assert reopened_store.view().days(DAILY) == {MONDAY, None, date(1, 1, 1)}


def test_root_path_supports_spaces_and_commas(spark, tmp_path, frame):
    store = TableStore(spark, f"file://{tmp_path}/sales, 2017/")
    assert_rows(store.replace(DAILY, frame((MONDAY, "a"))), [(MONDAY, "a")])


@pytest.mark.parametrize("table", [PLAIN, DAILY])
def test_overwrite_with_empty_dataframe_preserves_schema(store, frame, table):
    store.replace(table, frame((MONDAY, "a")))
    empty_df = store.replace(table, frame())
    assert (empty_df.dtypes, empty_df.count()) == (frame().dtypes, 0)


def test_partition_overwrite_with_empty_dataframe_clears_partition(store, frame):
    store.replace(DAILY, frame((MONDAY, "a"), (TUESDAY, "b")))
    with store.transaction() as transaction:
        transaction.replace_days(DAILY, frame(), [MONDAY])
    assert_rows(store.read(DAILY), [(TUESDAY, "b")])


def test_partition_overwrites_match_in_memory_reference(store, frame):
    rng, expected = random.Random(5), []
    days = [
        None,
        MONDAY,
        TUESDAY,
        date(2017, 1, 9),
        date(2017, 1, 31),
        date(2017, 2, 1),
    ]
    for step in range(8):
        replaced_days, read_days = rng.sample(days, 2), rng.sample(days, 3)
        new_rows = [(day, f"step {step}") for day in rng.sample(days, 5)]
        with store.transaction() as transaction:
            transaction.replace_days(DAILY, frame(*new_rows), replaced_days)
        expected = [row for row in expected if row[0] not in replaced_days] + new_rows
        assert_rows(store.read(DAILY), expected)
        assert_rows(
            store.read(DAILY, read_days),
            [row for row in expected if row[0] in read_days],
        )
        assert store.view().days(DAILY) == {day for day, _ in expected}

    compact(store, DAILY)
    assert len(store.view().folders(DAILY)) == len(store.view().days(DAILY))
    assert_rows(store.read(DAILY), expected)


def test_small_write_creates_partition_directory_per_day(store, frame):
    store.replace(DAILY, frame((MONDAY, "a"), (TUESDAY, "b")))
    (file,) = store.read(DAILY, [TUESDAY]).inputFiles()
    assert "/day=2017-01-03/" in file


@pytest.mark.parametrize("table", [PLAIN, DAILY])
def test_compaction_rewrites_only_fragmented_data(store, frame, table):
    store.replace(table, frame((MONDAY, "a"), (TUESDAY, "b")))
    with store.transaction() as transaction:
        transaction.append(table, frame((MONDAY, "c")))
    dirs_before = set(store.view().folders(table))
    compact(store, table)
    dirs_after = set(store.view().folders(table))
    assert (len(dirs_after - dirs_before), len(dirs_after & dirs_before)) == (
        1,
        table is DAILY,
    )
    assert_rows(store.read(table), [(MONDAY, "a"), (TUESDAY, "b"), (MONDAY, "c")])


def test_failed_transaction_leaves_all_tables_unchanged(store, frame):
    store.replace(PLAIN, frame((MONDAY, "old")))
    with pytest.raises(
        PySparkException, match="lost"
    ), store.transaction() as transaction:
        transaction.replace(PLAIN, frame((MONDAY, "new")))
        transaction.replace(
            DAILY, frame((MONDAY, "lost")).where("raise_error(id) IS NULL")
        )
    assert_rows(store.read(PLAIN), [(MONDAY, "old")])
    with pytest.raises(LookupError, match="no table daily"):
        store.read(DAILY)


def test_view_reads_original_snapshot_after_overwrite(store, frame):
    store.replace(PLAIN, frame((MONDAY, "a")))
    snapshot = store.view()
    store.replace(PLAIN, snapshot.read(PLAIN).withColumn("id", F.upper("id")))
    assert_rows(snapshot.read(PLAIN), [(MONDAY, "a")])
    assert_rows(store.read(PLAIN), [(MONDAY, "A")])


def test_append_allows_new_columns_but_rejects_type_changes(store, frame):
    store.replace(DAILY, frame((MONDAY, "a")))
    with store.transaction() as transaction:
        transaction.append(DAILY, frame((TUESDAY, "b")).selectExpr("day", "7 AS size"))
    assert_rows(store.read(DAILY), [(MONDAY, "a", None), (TUESDAY, None, 7)])
    with pytest.raises(
        TypeError, match="stored as string"
    ), store.transaction() as transaction:
        transaction.append(DAILY, frame().selectExpr("day", "1 AS id"))


def test_concurrent_transactions_conflict_only_on_same_table(store, frame):
    with store.transaction() as transaction:
        transaction.replace(PLAIN, frame((MONDAY, "a")))
        store.replace(DAILY, frame((MONDAY, "b")))
    assert store.view().tables() == [DAILY, PLAIN]

    with pytest.raises(ConcurrentWriteError), store.transaction() as transaction:
        transaction.append(PLAIN, frame((MONDAY, "slow")))
        store.replace(PLAIN, frame((MONDAY, "quick")))
    assert_rows(store.read(PLAIN), [(MONDAY, "quick")])


def test_unused_folders_lists_only_fully_superseded_writes(store, frame):
    old_file, *_ = store.replace(PLAIN, frame((MONDAY, "a"))).inputFiles()
    store.replace(PLAIN, frame())
    store.replace(DAILY, frame((MONDAY, "a"), (TUESDAY, "b")))
    with store.transaction() as transaction:
        transaction.replace_days(DAILY, frame((MONDAY, "c")), [MONDAY])
    (unused_dir,) = unused_folders(store)
    assert unused_dir in old_file


def test_materialize_writes_to_checkpoint_dir(spark, frame):
    file, *_ = materialize(frame((MONDAY, "a")), "rows").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_completed_job_deletes_only_its_own_intermediate_tables(spark, frame):
    input_df = materialize(frame((MONDAY, "a")), "freeing-given")
    result_df = materialize_job(
        spark, lambda: materialize(input_df, "freeing-work"), "freeing-result"
    )
    remaining_dirs = Path(spark.conf.get("spark.checkpoint.dir")).glob("freeing-*")
    assert sorted(path.name.split("-")[1] for path in remaining_dirs) == [
        "given",
        "result",
    ]
    assert_rows(result_df, [(MONDAY, "a")])


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
