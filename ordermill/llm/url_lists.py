"""Classify captured URLs against the block and allow lists in effect at fetch time.

Each list is a change log with `list_name`, `policy` (block or allow), `pattern`, `action`
(add or remove) and `effective_at`. A pattern is a host with an optional path, such as
`example.com/forum`, and also matches that host's subdomains and everything below that path.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.operators.joins import lookup_join
from ordermill.operators.ordered import scan_in_order
from ordermill.sources.scratch import materialize

VERDICT_COLUMNS = ("host", "blocked", "list_name", "pattern", "listed_since")

# An optional scheme and user, the host, an optional port, and the path up to a query or fragment.
_URL_PATTERN = r"^(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)[^/?#]*([^?#]*)"
_ENTRY_KEY_COLUMNS = ("pattern", "list_name", "blocks")


def build_validity_intervals(changes: DataFrame) -> DataFrame:
    """Convert a change log into `pattern`, `list_name`, `blocks`, `valid_from` and `valid_to`.

    An entry is valid from its addition (inclusive) to its removal (exclusive); `valid_to` is null
    while it is active. Redundant additions and removals are no-ops, and an addition takes
    precedence over a removal with the same timestamp. Changes with no timestamp, no host, or an
    unknown policy or action are ignored. Null is treated as a regular list name.
    """
    host, path = _parse_host_and_path(F.regexp_replace("pattern", r"^\*\.", ""))
    entry_states = (
        changes.where("policy IN ('block', 'allow') AND action IN ('add', 'remove')")
        .where(F.isnotnull("effective_at") & F.isnotnull(host))
        .groupBy(
            F.concat_ws("/", host, path).alias("pattern"),
            "list_name",
            (F.col("policy") == "block").alias("blocks"),
            F.col("effective_at").alias("at"),
        )
        .agg(F.max(F.col("action") == "add").alias("listed"))
    )
    transitions = (
        scan_in_order(
            entry_states, _ENTRY_KEY_COLUMNS, ["at"], previous={"was_listed": "listed"}
        )
        .where("listed <> coalesce(was_listed, false)")
        .withColumn("opens", F.col("listed").cast("long"))
    )
    return (
        scan_in_order(
            transitions, _ENTRY_KEY_COLUMNS, ["at"], totals={"stretch": "opens"}
        )
        .groupBy(*_ENTRY_KEY_COLUMNS, "stretch")
        .agg(
            F.min("at").alias("valid_from"),
            F.expr("max(if(listed, null, at)) AS valid_to"),
        )
        .drop("stretch")
    )


def classify_captures(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Add `VERDICT_COLUMNS` to every row of `captures` (`url`, `fetched_at`, ...).

    `intervals` comes from `build_validity_intervals`. Matching entries active at fetch time are
    ranked by longest host, then longest path, then allow before block, then list name; the first
    applies. Hosts are compared in lower case; scheme, user, port, query and fragment are ignored.

    If no entry matches, or the URL or fetch time is null, `blocked` is false and the entry's
    columns are null. Duplicate rows are preserved. Existing verdict columns are overwritten,
    and all other columns pass through. Empty input returns no rows.
    """
    return _apply_url_rules(captures.drop(*VERDICT_COLUMNS), intervals).select(
        "row.*", *VERDICT_COLUMNS
    )


def drop_blocked(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Drop the rows that `classify_captures` marks as blocked, leaving all columns unchanged."""
    return _apply_url_rules(captures, intervals).where("NOT blocked").select("row.*")


def _apply_url_rules(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    intervals = materialize(intervals, "intervals")
    rows = captures.select(F.struct("*").alias("row"), "url", "fetched_at")
    candidates = _explode_candidate_patterns(
        rows.select("url", "fetched_at").dropna().distinct(), intervals
    )
    matches = lookup_join(
        candidates, intervals.select(*_ENTRY_KEY_COLUMNS).distinct(), "pattern"
    )
    precedence = F.struct("generality", "blocks", "list_name", "pattern", "valid_from")
    verdicts = (
        _join_active_intervals(materialize(matches, "probes"), intervals)
        .groupBy("url", "fetched_at")
        .agg(F.min(precedence).alias("ruling"))
    )
    return lookup_join(rows, verdicts, ["url", "fetched_at"], "left").select(
        "row",
        _parse_host_and_path("url")[0].alias("host"),
        F.coalesce("ruling.blocks", F.lit(False)).alias("blocked"),
        "ruling.list_name",
        "ruling.pattern",
        F.col("ruling.valid_from").alias("listed_since"),
    )


def _parse_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Return a URL's host (null if missing) and its non-empty path segments."""
    host, path = (
        F.regexp_extract(F.trim(url), _URL_PATTERN, group) for group in (1, 2)
    )
    return (
        F.nullif(F.btrim(F.lower(host), F.lit(".")), F.lit("")),
        F.array_remove(F.split(path, "/"), ""),
    )


def _explode_candidate_patterns(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Explode captures into one row per candidate `pattern`, up to the maximum listed depth."""
    host, path = _parse_host_and_path("pattern")
    max_depths = intervals.agg(
        F.max(F.size(F.split(host, r"\."))), F.max(F.size(path))
    ).first()
    max_labels = max_depths[0] or 1
    max_segments = max_depths[1] or 0

    host, path = _parse_host_and_path("url")
    return (
        captures.where(F.isnotnull(host))
        .withColumns({"labels": F.split(host, r"\."), "path": path})
        .withColumn(
            "n", F.expr(f"explode(sequence(1, least(size(labels), {max_labels})))")
        )
        .withColumn(
            "m", F.expr(f"explode(sequence(0, least(size(path), {max_segments})))")
        )
        .selectExpr(
            "url",
            "fetched_at",
            "concat_ws('/', array_join(slice(labels, -n, n), '.'), slice(path, 1, m)) AS pattern",
            "array(-n, -m) AS generality",
        )
    )


def _join_active_intervals(candidates: DataFrame, intervals: DataFrame) -> DataFrame:
    """Keep the candidates whose entry is active at `fetched_at`, and add its `valid_from`.

    This as-of join unions intervals with candidates, sorts them and forward-fills the latest
    interval. That avoids a cross product per entry and spreads a skewed host across many tasks.
    """
    interval_starts = intervals.select(
        *_ENTRY_KEY_COLUMNS,
        F.col("valid_from").alias("fetched_at"),
        F.struct("valid_from", "valid_to").alias("interval"),
    )
    timeline = candidates.unionByName(interval_starts, allowMissingColumns=True)
    # Interval rows have a null URL, so they sort before candidates with the same timestamp.
    return (
        scan_in_order(
            timeline,
            _ENTRY_KEY_COLUMNS,
            ["fetched_at", "url"],
            previous={"latest": "interval"},
        )
        .where("url IS NOT NULL AND latest IS NOT NULL")
        .where("latest.valid_to IS NULL OR fetched_at < latest.valid_to")
        .select(*candidates.columns, "latest.valid_from")
    )
