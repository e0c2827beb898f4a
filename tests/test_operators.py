"""Tests for the relational operators against brute-force reference implementations."""

import math
import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermill.frames import create_local_dataframe
from ordermill.operators.asof import asof_join, forward_fill
from ordermill.operators.components import connected_components
from ordermill.operators.history import HistoryTable
from ordermill.operators.joins import lookup_join
from ordermill.operators.kmeans import fit_centres
from ordermill.operators.least_squares import fit_least_squares
from ordermill.operators.merge import find_mismatched_days, upsert
from ordermill.operators.ordered import rank_descending, scan_in_order
from ordermill.operators.profile import column_profile
from ordermill.operators.sketches import frequent_values
from ordermill.sources.store import Table
from tests.support.comparison import assert_rows, collect_sorted_rows
from tests.support.graphs import merge_overlapping_sets


def january(day: int) -> date:
    return date(2017, 1, day)


@pytest.fixture
def dice() -> random.Random:
    return random.Random(3)


@pytest.fixture
def many_slices(configure) -> None:
    """Disable AQE partition coalescing so that groups span multiple partitions."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.mark.usefixtures("many_slices")
def test_scan_propagates_running_totals_and_previous_values_across_partitions(
    spark, dice
):
    rows = [
        (dice.choice(["hot"] * 6 + ["a", "z", None]), step, dice.randint(-9, 9), note)
        for step in range(400)
        for note in [f"note {step}" if step % 150 == 7 else None]
    ]
    running_totals = defaultdict(int)
    last_notes = {}
    expected = []
    for group, step, amount, note in rows:
        running_totals[group] += amount
        expected.append(
            (group, step, amount, note, running_totals[group], last_notes.get(group))
        )
        last_notes[group] = note or last_notes.get(group)

    df = create_local_dataframe(
        spark, rows, "grp string, step int, amount int, note string"
    )
    scanned_df = scan_in_order(
        df,
        ["grp"],
        ["step"],
        totals={"so_far": "amount"},
        previous={"last_note": "note"},
    )
    assert_rows(scanned_df, expected)


@pytest.mark.usefixtures("many_slices")
def test_tied_rows_share_a_rank(spark, dice):
    rows = [
        (dice.choice("aaab"), dice.choice([0, 0, dice.randint(-40, 40)]))
        for _ in range(200)
    ]
    ranked_df = rank_descending(
        create_local_dataframe(spark, rows, "grp string, x int"), ["grp"], "x", "rank"
    )
    assert_rows(
        ranked_df, [(g, x, 1 + sum(h == g and y > x for h, y in rows)) for g, x in rows]
    )


def test_asof_join_matches_latest_version_at_or_before_event_time(spark, dice):
    timestamps = [datetime(2016, 10, 1) + timedelta(20 * step) for step in range(10)]
    versions = [
        ("hot", timestamps[2], timestamps[6], "first"),
        ("hot", timestamps[6], timestamps[8], None),
        ("hot", timestamps[8], None, "third"),
        (None, timestamps[0], None, "nobody's"),
    ]
    events = [("hot", timestamps[6])] * 100 + [
        (dice.choice(["hot", "hot", "cold", None]), dice.choice([None, *timestamps]))
        for _ in range(200)
    ]

    def get_version_as_of(key, ts):
        candidates = [
            v[1:] for v in versions if key and ts and v[0] == key and v[1] <= ts
        ]
        return candidates[-1] if candidates else (None, None, None)

    validity_schema = "valid_from timestamp_ntz, valid_to timestamp_ntz"
    joined_df = asof_join(
        create_local_dataframe(spark, events, "key string, moment timestamp_ntz"),
        create_local_dataframe(
            spark, versions, f"key string, {validity_schema}, state string"
        ),
        "key",
        at="moment",
    )
    assert_rows(joined_df, [(*event, *get_version_as_of(*event)) for event in events])


def test_forward_fill_propagates_nulls_and_skips_days_before_first_value(spark):
    days_df = create_local_dataframe(
        spark, [(january(day),) for day in (1, 3, 4, 5, 6)], "day date"
    )
    values_df = create_local_dataframe(
        spark, [(january(2), 1), (january(4), None), (january(6), 3)], "day date, x int"
    )
    assert_rows(
        forward_fill(days_df, values_df, "day"),
        [(january(3), 1), (january(4), None), (january(5), None), (january(6), 3)],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_splits_skewed_partition_between_aggregations(
    spark, configure, how
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.shuffle.partitions": "50",
        }
    )
    skewed_df = spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    lookup_df = (
        spark.range(20_000)
        .groupBy(F.expr("id % 9999 AS key"))
        .agg(F.max("id").alias("x"))
    )
    joined_df = lookup_join(skewed_df, lookup_df, "key", how).groupBy("key").sum()
    assert_rows(
        joined_df, skewed_df.join(lookup_df, "key", how).groupBy("key").sum().collect()
    )
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_connected_components_handles_long_chain_star_and_random_edges(spark, dice):
    edges = [
        *pairwise(range(300)),
        *((1_000, leaf) for leaf in range(1_001, 1_200)),
        *(
            (dice.randrange(2_000, 2_400), dice.randrange(2_000, 2_400))
            for _ in range(220)
        ),
    ]
    edges += [(b, a) for a, b in edges[::5]]
    components = defaultdict(set)
    labels_df = connected_components(
        create_local_dataframe(spark, edges, "a int, b int")
    )
    for node, component in labels_df.collect():
        components[component].add(node)
    assert set(map(frozenset, components.values())) == merge_overlapping_sets(
        e for e in edges if e[0] != e[1]
    )


def test_upsert_moves_key_without_rewriting_unaffected_partitions(spark, store):
    table = Table("lines", partition_by="day")
    schema = "key string, day date"
    store.replace(
        table,
        create_local_dataframe(spark, [("a", january(1)), ("b", january(2))], schema),
    )
    unaffected_files = store.read(table, [january(2)]).inputFiles()
    with store.transaction() as transaction:
        upsert(
            transaction,
            table,
            create_local_dataframe(spark, [("a", january(3))] * 2, schema),
            ["key"],
        )
    assert_rows(
        store.read(table), [("a", january(3)), ("a", january(3)), ("b", january(2))]
    )
    assert store.read(table, [january(1), january(2)]).inputFiles() == unaffected_files


def test_find_mismatched_days_compares_values_duplicate_counts_and_null_positions(
    spark,
):
    common_rows = [(january(1), "x", "y"), (january(2), "x", "y")]
    left = [
        *common_rows,
        (january(2), "x", "y"),
        (january(3), None, "x"),
        (None, "x", "y"),
    ]
    right = [
        *common_rows,
        (january(3), "x", None),
        (None, "x", "z"),
        (january(4), None, None),
    ]
    dfs = (
        create_local_dataframe(spark, rows, "day date, a string, b string")
        for rows in (left, right)
    )
    assert find_mismatched_days(*dfs, "day") == {
        january(2),
        january(3),
        january(4),
        None,
    }


HISTORY = HistoryTable("states", key="key", tracked=("state",), payload=("note",))
OBSERVATION_SCHEMA = "key string, seen timestamp_ntz, state string, note int"


def snapshot_time(month: int) -> datetime:
    return datetime(2017, month, 1, 3)


def test_history_opens_version_only_when_tracked_column_changes(spark):
    observations = [
        ("a", snapshot_time(1), None, 1),
        ("a", snapshot_time(2), None, 2),
        ("a", snapshot_time(3), "new", 3),
        ("a", snapshot_time(3), "old", 0),
        ("a", snapshot_time(4), None, 4),
        ("b", snapshot_time(1), "new", 5),
    ]
    assert_rows(
        HISTORY.versions(
            create_local_dataframe(spark, observations, OBSERVATION_SCHEMA), "seen"
        ),
        [
            ("a", snapshot_time(1), snapshot_time(3), None, 1),
            ("a", snapshot_time(3), snapshot_time(4), "old", 0),
            ("a", snapshot_time(4), None, None, 4),
            ("b", snapshot_time(1), None, "new", 5),
        ],
    )


@pytest.mark.parametrize(
    ("batches", "in_order"),
    [
        (([1, 2], [3], [3], [4, 5, 6], [2, 5]), True),
        (([2, 6], [4], [1, 5], [3, 4]), False),
    ],
)
def test_incremental_merges_in_any_order_match_full_rebuild(
    spark, store, dice, batches, in_order
):
    observations = [
        (
            f"key {dice.randrange(25)}",
            snapshot_time(dice.randint(1, 6)),
            dice.choice(["x", "y", None]),
            n,
        )
        for n in range(120)
    ]
    observations_df = create_local_dataframe(spark, observations, OBSERVATION_SCHEMA)
    closed_before = set()
    for months in batches:
        HISTORY.merge(
            store, observations_df.where(F.month("seen").isin(months)), "seen"
        )
        closed_after = set(
            HISTORY.read(store.view()).dropna(subset="valid_to").collect()
        )
        assert closed_before <= closed_after or not in_order
        closed_before = closed_after

    stored_df = HISTORY.read(store.view())
    assert_rows(
        stored_df.drop("version_id"),
        collect_sorted_rows(HISTORY.versions(observations_df, "seen")),
    )
    assert stored_df.select("version_id").distinct().count() == stored_df.count()


def test_history_merges_late_arriving_rows_without_rewriting_unaffected_partitions(
    spark, store
):
    def merge(*observations):
        HISTORY.merge(
            store,
            create_local_dataframe(spark, observations, OBSERVATION_SCHEMA),
            "seen",
        )

    merge(
        ("a", snapshot_time(2), "shipped", 2),
        ("a", snapshot_time(4), "shipped", 4),
        ("b", snapshot_time(6), "new", 6),
    )
    unaffected_files = store.read(HISTORY.table, [snapshot_time(6).date()]).inputFiles()
    merge(("a", snapshot_time(3), "canceled", 3))
    merge(("a", snapshot_time(1), "created", 1))
    assert_rows(
        HISTORY.read(store.view()).where("key = 'a'").drop("key", "version_id"),
        [
            (snapshot_time(1), snapshot_time(2), "created", 1),
            (snapshot_time(2), snapshot_time(3), "shipped", 2),
            (snapshot_time(3), snapshot_time(4), "canceled", 3),
            (snapshot_time(4), None, "shipped", 4),
        ],
    )
    assert (
        store.read(HISTORY.table, [snapshot_time(6).date()]).inputFiles()
        == unaffected_files
    )


def test_out_of_order_snapshot_becomes_current_version(spark, store):
    for month, state in [(5, "z"), (5, "y"), (2, "x")]:
        snapshot_df = create_local_dataframe(
            spark, [("a", state, 0)], "key string, state string, note int"
        )
        HISTORY.take_snapshot(store, snapshot_df, snapshot_time(month))
    first_ts, second_ts, third_ts = (
        snapshot_time(5) + timedelta(seconds=n) for n in range(3)
    )
    assert_rows(
        HISTORY.read(store.view()).select("valid_from", "valid_to", "state"),
        [(first_ts, second_ts, "z"), (second_ts, third_ts, "y"), (third_ts, None, "x")],
    )


def test_snapshots_close_changed_keys_and_leave_missing_keys_open(spark, store):
    snapshots = [
        [("same", None, 1), ("changed", "x", 1), ("absent", "x", 1)],
        [("same", None, 2), ("changed", None, 2), ("new", "x", 2)],
    ]
    for month in (1, 2, 2):
        snapshot_df = create_local_dataframe(
            spark, snapshots[month - 1], "key string, state string, note int"
        )
        HISTORY.take_snapshot(store, snapshot_df, snapshot_time(month))
    assert_rows(
        HISTORY.read(store.view()).drop("version_id"),
        [
            ("same", snapshot_time(1), None, None, 1),
            ("absent", snapshot_time(1), None, "x", 1),
            ("changed", snapshot_time(1), snapshot_time(2), "x", 1),
            ("changed", snapshot_time(2), None, None, 2),
            ("new", snapshot_time(2), None, "x", 2),
        ],
    )


def test_kmeans_reinitializes_empty_cluster(spark):
    points_df = create_local_dataframe(
        spark, [(0.0, 3), (1.0, 1), (50.0, 1)], "x double, weight int"
    )
    centroids = fit_centres(
        points_df, ["x"], "weight", [(0.0,), (0.0,)], tolerance=0.001
    )
    assert sorted(centroids) == [(0.25,), (50.0,)]
    with pytest.raises(RuntimeError, match="did not settle"):
        fit_centres(
            points_df, ["x"], "weight", [(0.0,), (0.0,)], tolerance=0.001, max_steps=1
        )


def test_frequent_values_rejects_min_share_below_sketch_resolution(spark):
    with pytest.raises(ValueError, match="cannot list"):
        frequent_values(spark.range(5), {"id": F.col("id")}, min_share=0.0001)


def test_least_squares_matches_numpy(spark, dice):
    rows = [(dice.gauss(1e6, 5), dice.random(), dice.gauss(0, 1)) for _ in range(50)]
    df = create_local_dataframe(
        spark, [*rows, (None, 1.0, 1.0)], "a double, b double, y double"
    )
    fit = fit_least_squares(df, "y", ["a", "b"])

    a, b, y = np.array(rows).T
    design_matrix = np.column_stack([np.ones(50), a - 1e6, b])
    (intercept, *slopes), (residual,), *_ = np.linalg.lstsq(design_matrix, y)
    assert fit.rows == 50
    assert fit.coefficients == pytest.approx([intercept - 1e6 * slopes[0], *slopes])
    assert math.isclose(fit.r_squared, 1 - residual / (50 * y.var()), rel_tol=1e-6)


@pytest.mark.parametrize(
    ("rows", "coefficients"),
    [
        ([], None),
        ([(1, 5, 1), (2, 5, 3), (3, 5, 2)], None),
        ([(1, 3, 1), (2, 5, 3), (4, 9, 2), (7, 15, 2)], None),
        ([(1, 3, 4), (2, 1, 4), (4, 9, 4)], (4, 0, 0)),
    ],
    ids=["no rows", "constant predictor", "dependent predictors", "constant target"],
)
def test_least_squares_returns_none_for_undefined_statistics(spark, rows, coefficients):
    fit = fit_least_squares(
        create_local_dataframe(spark, rows, "a int, b int, y int"), "y", ["a", "b"]
    )
    assert (fit.rows, fit.coefficients, fit.r_squared) == (
        len(rows),
        coefficients,
        None,
    )


def test_profile_counts_code_points_and_keeps_empty_tables(spark):
    text_rows = [("\N{GRINNING FACE}b",), ("\N{GRINNING FACE}b",), (" ",), (None,)]
    tables = {
        "full": create_local_dataframe(spark, text_rows, "x string"),
        "bare": create_local_dataframe(spark, [], "y int"),
    }
    assert_rows(
        column_profile(tables), [("full", "x", 4, 1, 2, 5), ("bare", "y", 0, 0, 0, 0)]
    )
