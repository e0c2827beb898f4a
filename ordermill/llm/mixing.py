"""Mix sources to target weights on a low-discrepancy schedule, using only DataFrame functions.

Each source's documents are shuffled and concatenated for each epoch, then split into fixed-size
blocks until its target is reached. The van der Corput sequence, mapped through the sources'
cumulative block counts, assigns a source to every slot of the mix, and a source's n-th slot gets
its n-th block. In any contiguous range of slots, each source is within a few blocks of its share.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.frames import create_local_dataframe
from ordermill.operators.joins import lookup_join
from ordermill.operators.ordered import scan_in_order
from ordermill.sources.scratch import materialize

# Adds a `weight` column to a DataFrame with one (`source`, `source_size`) row per source.
type Weighting = Callable[[DataFrame], DataFrame]

USAGE_COLUMNS = ("source_size", "target", "taken")


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name, using `default` for unlisted sources."""

    def add_weights(sources: DataFrame) -> DataFrame:
        lookup = create_local_dataframe(
            sources.sparkSession, weights.items(), "name string, weight double"
        )
        joined = sources.join(
            lookup, sources["source"].eqNullSafe(lookup["name"]), "left"
        )
        return joined.drop("name").fillna({"weight": default})

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign `weights` round-robin to the sources in code point order, nulls last."""
    index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.lit([float(weight) for weight in weights])[index % len(weights)]
    return lambda sources: sources.withColumn("weight", weight)


@dataclass(frozen=True)
class MixPlan:
    """A plan for mixing sources.

    `rows` has each input row as the struct `row`, keyed by `serial`. `sources` has the size,
    weight and target of each source. `spans` maps `length` tokens of row `serial`, starting at
    token `start`, to `offset` in `slot`, for one `epoch` of its `origin`. Slots define the order
    but are not consecutive. Within an epoch, rows are ordered by `draw`, a hash seeded by `seed`.
    """

    rows: DataFrame
    sources: DataFrame
    spans: DataFrame
    seed: int

    def schedule(self) -> DataFrame:
        """Return the spans with the `doc_id` and `source` of their documents."""
        doc_metadata = self.rows.select("serial", "row.doc_id", "row.source")
        return self.spans.join(doc_metadata, "serial").drop("serial", "origin", "draw")

    def usage(self) -> DataFrame:
        """Return every row with its source's `source_size` and `target`, and its tokens `taken`."""
        token_counts = self.spans.groupBy("serial").agg(F.sum("length").alias("taken"))
        with_counts = self.rows.join(token_counts, "serial", "left").fillna(
            {"taken": 0}
        )
        return (
            lookup_join(with_counts, self.sources, "origin")
            .withColumn("row", F.col("row").dropFields(*USAGE_COLUMNS))
            .select("row.*", *USAGE_COLUMNS)
        )

    def documents(self) -> DataFrame:
        """Return each input row, unchanged, once for every epoch that includes it.

        Texts are not truncated, so a source's last document may overshoot its target. Each row is
        only compared with its source's cutoff in the schedule, so texts need not be shuffled.
        """
        cutoff = F.max(F.struct("epoch", "draw", "serial")).alias("last")
        cutoffs = materialize(self.spans.groupBy("origin").agg(cutoff), "mix-ends")
        last_epoch_key = F.struct(
            "last.epoch", _shuffle_key(self.seed, "last.epoch"), "serial"
        )
        num_epochs = F.col("last.epoch") + (last_epoch_key <= F.col("last")).cast("int")
        return (
            lookup_join(self.rows.where("tokens > 0"), cutoffs, "origin")
            .withColumn("repeat", F.explode(F.array_repeat(F.lit(True), num_epochs)))
            .select("row.*")
        )


def mix_sources(
    docs: DataFrame,
    token_count: Column | str,
    weighting: Weighting,
    *,
    budget_share: float = 1.0,
    max_epochs: float = 1.0,
    block_tokens: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `docs` (`doc_id`, `source`, ...), each of which has `token_count` tokens.

    A budget of `budget_share` times the total tokens is allocated by weight. Each target is capped
    at `max_epochs` times its source's size, and the excess is redistributed. Each source supplies
    its target, rounded down to a whole token. The same rows and `seed` give the same mix.

    Null is a valid source. A null or negative token count is treated as 0. Such rows are never
    sampled, nor are sources without a positive weight. Duplicate rows and rows with null ids count
    as separate documents. Other columns pass through, except that `usage` overwrites existing
    `USAGE_COLUMNS`. Empty input gives an empty mix.
    """
    if budget_share < 0 or max_epochs <= 0 or block_tokens < 1:
        raise ValueError(
            "the budget must not be negative; epochs and blocks must be positive"
        )
    rows = materialize(
        docs.select(
            F.struct("*").alias("row"),
            F.monotonically_increasing_id().alias("serial"),
            # Wrap the source in a struct to get a null-safe join key.
            F.struct("source").alias("origin"),
            F.greatest(token_count, F.lit(0)).cast("long").alias("tokens"),
        ),
        "mix-rows",
        bulky="text" in docs.columns,
    )
    source_sizes = rows.groupBy("origin.source").agg(
        F.sum("tokens").alias("source_size")
    )
    targets = _with_targets(weighting(source_sizes), budget_share, max_epochs)
    sources = materialize(_with_blocks(targets, block_tokens), "mix-sources")

    blocks = _shuffled_blocks(rows, sources, block_tokens, seed)
    spans = blocks.join(_ranked_slots(sources), ["origin", "block"]).select(
        "slot", "offset", "serial", "epoch", "start", "length", "origin", "draw"
    )
    return MixPlan(rows, sources, spans, seed)


def _with_targets(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Allocate the budget by water-filling. Global windows here and below see one row per source.

    Sources reach their cap in order of cap per unit weight. Each capped source raises the tokens
    per unit weight left for the rest, and the highest such level is the final one.
    """
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.when(weight > 0, F.col("source_size") * float(max_epochs)).otherwise(0.0)
    window = Window.orderBy(F.try_divide(cap, weight), "source")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    capped_tokens = (
        F.sum(cap).over(window.rowsBetween(Window.unboundedPreceding, 0)) - cap
    )
    capped_weight = (
        F.sum(weight).over(window.rowsBetween(Window.unboundedPreceding, 0)) - weight
    )
    budget = F.sum("source_size").over(full_window) * float(budget_share)
    level = F.try_divide(
        budget - capped_tokens, F.sum(weight).over(full_window) - capped_weight
    )
    return sources.withColumn("level", level).select(
        F.struct("source").alias("origin"),
        "source_size",
        weight.alias("weight"),
        F.least(cap, weight * F.max("level").over(full_window)).alias("target"),
    )


def _with_blocks(sources: DataFrame, block_tokens: int) -> DataFrame:
    """Add each source's token `quota`, block count and cumulative block offset."""
    running_window = Window.orderBy("origin").rowsBetween(Window.unboundedPreceding, 0)
    return (
        sources.withColumn("quota", F.floor("target"))
        .withColumn("blocks", F.ceil(F.col("quota") / block_tokens))
        .withColumn(
            "blocks_before", F.sum("blocks").over(running_window) - F.col("blocks")
        )
    )


def _shuffle_key(seed: int, epoch_column: str) -> Column:
    """Return a seeded pseudorandom sort key that orders rows within an epoch."""
    return F.xxhash64(F.lit(seed), epoch_column, "row.doc_id", "tokens").alias("draw")


def _shuffled_blocks(
    rows: DataFrame, sources: DataFrame, size: int, seed: int
) -> DataFrame:
    """Split each source's shuffled epochs into blocks of `size` tokens, as document spans."""
    epoch_rows = (
        lookup_join(rows.where("tokens > 0"), sources.where("quota > 0"), "origin")
        .withColumn(
            "epoch", F.explode(F.expr("sequence(0, int((quota - 1) DIV source_size))"))
        )
        .select(
            "origin", "epoch", _shuffle_key(seed, "epoch"), "serial", "tokens", "quota"
        )
    )
    packed = scan_in_order(
        epoch_rows, ["origin"], ["epoch", "draw", "serial"], totals={"end": "tokens"}
    )
    span_start = F.greatest("begin", F.col("block") * size)
    span_end = F.least("end", (F.col("block") + 1) * size)
    return (
        packed.withColumns(
            {"begin": F.expr("end - tokens"), "end": F.least("end", "quota")}
        )
        .where("begin < end")
        .withColumn(
            "block",
            F.explode(F.expr(f"sequence(begin DIV {size}, (end - 1) DIV {size})")),
        )
        .select(
            "origin",
            "block",
            "serial",
            "epoch",
            "draw",
            (span_start % size).alias("offset"),
            (span_start - F.col("begin")).alias("start"),
            (span_end - span_start).alias("length"),
        )
    )


def _ranked_slots(sources: DataFrame) -> DataFrame:
    """Assign an `origin` to every `slot`, and number each source's slots from 0 as `block`.

    The first 2**k van der Corput points, times 2**k, are the numbers below 2**k with their bits
    reversed. Each occurs once, so a source gets exactly as many slots as it has blocks. Points
    beyond the last block leave their slots empty.
    """
    active = sources.where("blocks > 0")
    num_sources, num_blocks = active.agg(
        F.count("*"), F.coalesce(F.sum("blocks"), F.lit(0))
    ).first()
    bits = max(num_blocks - 1, 1).bit_length()
    reversed_bits = (
        F.shiftleft(F.shiftright("slot", bit).bitwiseAND(1), bits - 1 - bit)
        for bit in range(bits)
    )
    # Use about one bin per source, so the range join of points to sources runs as an equi-join.
    bin_size = num_blocks // max(num_sources, 1) + 1
    points = (
        sources.sparkSession.range(2**bits)
        .toDF("slot")
        .withColumn("point", reduce(lambda acc, x: acc + x, reversed_bits))
        .withColumn("cell", F.expr(f"point DIV {bin_size}"))
    )
    bins_expr = f"sequence(blocks_before DIV {bin_size}, (blocks_before + blocks - 1) DIV {bin_size})"
    slots = (
        points.join(active.withColumn("cell", F.explode(F.expr(bins_expr))), "cell")
        .where("point >= blocks_before AND point < blocks_before + blocks")
        .selectExpr("origin", "slot", "1L AS one")
    )
    ranked = scan_in_order(slots, ["origin"], ["slot"], totals={"rank": "one"})
    return ranked.selectExpr("origin", "slot", "rank - 1 AS block")
