"""Tests for effective-dated URL blocklists and allowlists. All hosts and lists are synthetic."""

import random
from datetime import datetime, timedelta

from ordermill.frames import create_local_dataframe
from ordermill.llm.url_lists import (
    drop_blocked,
    classify_captures,
    build_validity_intervals,
)
from tests.llm.corpora import with_clashing_columns
from tests.support.comparison import assert_rows


def day(offset):
    return None if offset is None else datetime(2024, 1, 1) + timedelta(offset)


def make_intervals(spark, changes):
    rows = [(*change[:-1], day(change[-1])) for change in changes]
    columns = "list_name string, policy string, pattern string, action string"
    return build_validity_intervals(
        create_local_dataframe(spark, rows, f"{columns}, effective_at timestamp_ntz")
    )


def make_captures(spark, rows):
    timestamped_rows = [(url, day(offset)) for url, offset in rows]
    return create_local_dataframe(
        spark, timestamped_rows, "url string, fetched_at timestamp_ntz"
    )


def test_builds_validity_intervals_from_change_log(spark):
    events = [
        ("remove", 0),
        ("add", 1),
        ("add", 1),
        ("add", 2),
        ("remove", 3),
        ("remove", 4),
    ]
    events += [("remove", 5), ("add", 5), ("remove", None), ("pause", 6)]
    changes = [
        (None, "block", "*.Example.com./a/", action, offset)
        for action, offset in events
    ]
    changes += [("x", "block", None, "add", 1), ("x", "maybe", "example.com", "add", 1)]
    assert_rows(
        make_intervals(spark, changes),
        [
            ("example.com/a", None, True, day(start), day(end))
            for start, end in [(1, 3), (5, None)]
        ],
    )


def test_most_specific_active_rule_takes_precedence(spark):
    intervals_df = make_intervals(
        spark,
        [
            ("spam", "block", "example.com", "add", 10),
            ("spam", "block", "example.com", "remove", 20),
            ("fine", "allow", "www.example.com/docs", "add", 15),
        ],
    )
    expected = {
        ("http://example.com", 9): (False, None),
        ("http://example.com", 10): (True, "spam"),
        ("http://example.com", 20): (False, None),
        ("http://example.com", None): (False, None),
        (" HTTPS://me:pw@A.B.EXAMPLE.com.:8080?q ", 12): (True, "spam"),
        ("http://notexample.com/example.com", 12): (False, None),
        ("http://example.com@other.org/", 12): (False, None),
        ("www.example.com/docs/a#top", 14): (True, "spam"),
        ("www.example.com//docs?a", 15): (False, "fine"),
        ("www.example.com/docs2", 15): (True, "spam"),
        ("http://" + "a." * 50_000 + "example.com" + "/b" * 50_000, 15): (True, "spam"),
        ("http://[::1]:80/", 15): (False, None),
        ("", 15): (False, None),
        (None, 15): (False, None),
    }
    captures_df = with_clashing_columns(
        make_captures(spark, [*expected] * 2)
    ).selectExpr("*", "1 AS blocked")
    assert_rows(
        classify_captures(captures_df, intervals_df).select(
            "url", "fetched_at", "blocked", "list_name"
        ),
        [(url, day(offset), *decision) for (url, offset), decision in expected.items()]
        * 2,
    )
    allowed_df = drop_blocked(captures_df, intervals_df)
    assert (allowed_df.dtypes, allowed_df.count()) == (captures_df.dtypes, 18)


def test_skewed_host_with_frequent_changes_matches_log_replay(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    patterns = [
        "w.hot.org/a",
        "w.hot.org",
        "hot.org/a/b",
        "hot.org/a",
        "hot.org",
        "org",
    ]
    lists = [("x", "allow"), ("x", "block"), ("y", "block")]
    changes = [
        (*rng.choice(lists), rng.choice(patterns), action, rng.randrange(90))
        for action in rng.choices(["add", "remove"], [1, 6], k=400)
    ]
    hosts = ["w.hot.org"] * 4 + ["hot.org", "cold.org", "cold.net"]
    fetches = [
        (rng.choice(hosts), rng.choice(["", "a", "a/b", "b"]), rng.randrange(90))
        for _ in range(600)
    ]

    def replay_log(host, path, as_of_day):
        for pattern in patterns:
            host_suffix, _, path_prefix = pattern.partition("/")
            for name, policy in lists:
                events = [
                    (c[4], c[3] == "add")
                    for c in changes
                    if c[:3] == (name, policy, pattern)
                ]
                _, is_active = max(
                    (event for event in events if event[0] <= as_of_day),
                    default=(0, False),
                )
                if (
                    is_active
                    and host.endswith(host_suffix)
                    and path.startswith(path_prefix)
                ):
                    return policy == "block", name, pattern
        return False, None, None

    captures_df = make_captures(
        spark, [(f"http://{host}/{path}", offset) for host, path, offset in fetches]
    )
    assert_rows(
        classify_captures(captures_df, make_intervals(spark, changes)).drop(
            "listed_since"
        ),
        [
            (
                f"http://{host}/{path}",
                day(offset),
                host,
                *replay_log(host, path, offset),
            )
            for host, path, offset in fetches
        ],
    )


def test_handles_empty_lists_and_empty_captures(spark):
    classified_df = classify_captures(
        make_captures(spark, [("http://a.org", 1)]), make_intervals(spark, [])
    )
    assert_rows(
        classified_df, [("http://a.org", day(1), "a.org", False, None, None, None)]
    )
    intervals_df = make_intervals(spark, [("x", "block", "a.org", "add", 0)])
    assert classify_captures(make_captures(spark, []), intervals_df).collect() == []
