"""Exact deduplication: group by a 128-bit content hash, then verify byte for byte."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.salting import explode_salts, salted_join, add_salt
from ordermill.llm.texts import or_empty
from ordermill.sources.scratch import materialize

DEDUP_COLUMNS = ("keep_id", "group_size", "kept")


def md5_bytes(content: Column) -> Column:
    """Return the 16-byte MD5 digest. Collisions can be forged, but byte comparison catches them."""
    return F.unhex(F.md5(content))


def mark_exact_duplicates(
    docs: DataFrame,
    *,
    normalise: Callable[[Column], Column] = or_empty,
    prefer_longest: bool = False,
    with_text: bool = True,
    content_hash: Callable[[Column], Column] = md5_bytes,
) -> DataFrame:
    """Add `keep_id`, `group_size` and `kept` to every row of `docs` (`doc_id`, `text`, ...).

    Rows are duplicates when their texts are byte-identical after `normalise`. The row with the
    smallest id is kept; with `prefer_longest`, the longest original text in code points takes
    priority. Without `with_text`, the text is omitted and materialized only for duplicates.

    Null text is treated as empty. Null ids sort last, and `keep_id` is null if such a row is kept.
    Identical rows all count towards `group_size`, and exactly one is `kept`. Existing
    `DEDUP_COLUMNS` are overwritten; other columns pass through. Empty input gives empty output.
    """
    marked = _mark_duplicate_rows(
        docs.drop(*DEDUP_COLUMNS), normalise, prefer_longest, with_text, content_hash
    )
    return marked.select("row.*", *DEDUP_COLUMNS)


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    normalise: Callable[[Column], Column] = or_empty,
    prefer_longest: bool = False,
) -> DataFrame:
    """Return the rows that `mark_exact_duplicates` keeps, with all their columns unchanged."""
    return (
        _mark_duplicate_rows(docs, normalise, prefer_longest, True, md5_bytes)
        .where("kept")
        .select("row.*")
    )


def _mark_duplicate_rows(
    docs: DataFrame,
    normalise: Callable[[Column], Column],
    prefer_longest: bool,
    with_text: bool,
    content_hash: Callable[[Column], Column],
) -> DataFrame:
    """Return each input row as the struct `row`, along with the `DEDUP_COLUMNS`."""
    doc_id = F.col("row.doc_id")
    text = or_empty("row.text")
    content = or_empty(normalise(text)).cast("binary")
    hashed = docs.select(F.struct("*").alias("row")).withColumn(
        "hash", content_hash(content)
    )
    duplicate_hashes = materialize(
        hashed.groupBy("hash").agg(F.count("*").alias("members")).where("members > 1"),
        "hashes",
    )

    # Keep the smallest sort key. `serial` breaks ties of identical rows and is materialized once.
    sort_key = F.struct(
        (-F.length(text) if prefer_longest else F.lit(0)).alias("shortness"),
        F.isnull(doc_id).alias("unnamed"),
        doc_id.alias("doc_id"),
        F.monotonically_increasing_id().alias("serial"),
    )
    flagged = materialize(
        salted_join(hashed, duplicate_hashes, "hash", doc_id, "left").select(
            (F.col("row") if with_text else F.col("row").dropFields("text")).alias(
                "row"
            ),
            "hash",
            sort_key.alias("claim"),
            F.isnotnull("members").alias("suspect"),
            F.when(F.isnotnull("members"), content).alias("content"),
        ),
        "screened",
        bulky=with_text,
    )
    unique_rows = flagged.where(~F.col("suspect")).selectExpr(
        "row", "claim", "claim AS keeper", "1L AS group_size"
    )
    duplicates = _resolve_hash_collisions(
        add_salt(flagged.where("suspect"), duplicate_hashes, "hash", "claim")
    )
    return unique_rows.unionByName(duplicates).selectExpr(
        "row",
        "keeper.doc_id AS keep_id",
        "group_size",
        "claim.serial = keeper.serial AS kept",
    )


def _resolve_hash_collisions(candidates: DataFrame) -> DataFrame:
    """Group each hash's rows by content. Partial aggregation emits one text per group and task."""
    groups = candidates.groupBy("hash", "content").agg(
        F.min("claim").alias("keeper"),
        F.count("*").alias("group_size"),
        F.max("salt").alias("last_salt"),
    )
    salted = groups.withColumn("salt", explode_salts(F.col("last_salt") + 1))
    return candidates.join(salted, ["hash", "salt", "content"]).select(
        "row", "claim", "keeper", "group_size"
    )
