"""Test incremental loads, partition repair, and merging of late-arriving reviews."""

from datetime import date, datetime
from pathlib import Path
from unittest.mock import Mock

from ordermill.frames import create_local_dataframe
from ordermill.plans import incremental
from ordermill.plans.queries import fct_order_items_late_repair
from ordermill.sources.store import Table
from tests.support.comparison import assert_rows
from tests.support.shop import row, write_shop

LINES = Table("lines", partition_by="day")
FIRST, SECOND, THIRD = (date(2017, 1, day) for day in (1, 2, 3))


def lines(spark, *rows):
    return create_local_dataframe(spark, rows, "key string, day date")


def test_late_and_null_date_rows_are_skipped_until_repair(spark, store):
    existing = [("old", SECOND), ("undated", None)]
    incremental.load_increment(
        store, LINES, lines(spark, *existing, ("moved", FIRST)), ["key"]
    )

    loaded = [("moved", THIRD), ("new", THIRD)]
    skipped = [("late", SECOND), ("also undated", None)]
    source_df = lines(spark, *existing, *loaded, *skipped)
    for _ in range(2):
        incremental.load_increment(store, LINES, source_df, ["key"])
        assert_rows(store.read(LINES), existing + loaded)

    unaffected_files = store.read(LINES, [THIRD]).inputFiles()
    assert incremental.repair_days(store, LINES, source_df) == {SECOND, None}
    assert incremental.repair_days(store, LINES, source_df) == set()
    assert_rows(store.read(LINES), existing + loaded + skipped)
    assert store.read(LINES, [THIRD]).inputFiles() == unaffected_files


def test_final_load_and_repair_share_materialized_edge_case_lines(
    spark, tmp_path, monkeypatch
):
    def make_extract(order_id, purchased_at, day):
        return (
            order_id,
            None,
            purchased_at,
            datetime(2017, 1, day),
            datetime(2017, 1, day),
        )

    extracts = [
        make_extract("punctual", str(SECOND), 2),
        make_extract("moved", str(FIRST), 2),
        make_extract("moved", str(SECOND), 9),
        make_extract("new", str(THIRD), 9),
        make_extract("ancient", "1500-01-01", 9),
        make_extract("", str(FIRST), 9),
        *[make_extract("undated", None, 9)] * 2,
    ]
    priced_items = [
        row(
            "raw_order_items",
            order_id=order_id,
            order_item_id="1",
            price="5",
            freight_value="1",
        )
        for order_id in (
            "punctual",
            "moved",
            "new",
            "undated",
            "undated",
            "stray",
            "",
            None,
        )
    ]
    items = [*priced_items, row("raw_order_items", order_id="ancient")]
    shop_dir = write_shop(
        {"raw_order_extracts": extracts, "raw_order_items": items}, tmp_path
    )
    load = Mock(wraps=incremental.load_increment)
    repair = Mock(wraps=incremental.repair_days)
    monkeypatch.setattr(incremental, "load_increment", load)
    monkeypatch.setattr(incremental, "repair_days", repair)

    assert_rows(
        fct_order_items_late_repair(spark, shop_dir, [THIRD]),
        [
            (FIRST, 1, 0, 6, None),
            (SECOND, 1, 2, 6, 12),
            (date(1500, 1, 1), 0, 1, None, None),
            (None, 0, 2, None, 12),
        ],
    )
    load_files, repair_files = (
        set(spy.call_args.args[2].inputFiles()) for spy in (load, repair)
    )
    assert load.call_count == 2 and load_files == repair_files
    assert not any("raw_order" in file for file in repair_files)


def test_empty_increment_writes_nothing(spark, store):
    for _ in range(2):
        incremental.load_increment(store, LINES, lines(spark, ("only", FIRST)), ["key"])
    assert len(list(Path(store.root, LINES.name).iterdir())) == 1


def test_high_water_mark_defaults_to_1900_for_empty_table(spark, store):
    incremental.load_increment(store, LINES, lines(spark), ["key"])
    updates_df = lines(
        spark, ("placeholder", date(1900, 1, 1)), ("undated", None), ("real", FIRST)
    )
    incremental.load_increment(store, LINES, updates_df, ["key"])
    assert_rows(store.read(LINES), [("real", FIRST)])


def test_upsert_supports_schema_evolution(spark, store):
    initial_df = lines(spark, ("kept", FIRST), ("moved", FIRST)).selectExpr(
        "*", "1 AS dropped"
    )
    incremental.load_increment(store, LINES, initial_df, ["key"])
    updates_df = lines(spark, ("moved", SECOND)).selectExpr("*", "2 AS gained")
    incremental.load_increment(store, LINES, updates_df, ["key"])
    assert_rows(
        store.read(LINES), [("kept", FIRST, 1, None), ("moved", SECOND, None, 2)]
    )


def test_merge_handles_reviews_arriving_before_or_after_their_order(spark, store):
    def merge(order_ids, reviews):
        orders = [(order_id, FIRST) for order_id in order_ids]
        incremental.merge_into_order_fact(
            store,
            create_local_dataframe(spark, orders, "order_id string, order_date date"),
            create_local_dataframe(spark, reviews, "order_id string, review_score int"),
        )

    merge("abc", [("a", 3), ("b", 3), ("d", 5), (None, 1)])
    initial_snapshot = store.view()
    for _ in range(2):
        merge("d", [("a", 2), ("b", 4), ("c", 1), ("d", 1), ("stray", 1)])
        assert_rows(
            incremental.score_changes(initial_snapshot, store.view()).drop(
                "order_date"
            ),
            [
                ("a", 3, 3, "kept"),
                ("b", 4, 3, "updated"),
                ("c", 1, None, "updated"),
                ("d", 5, None, "inserted"),
            ],
        )
