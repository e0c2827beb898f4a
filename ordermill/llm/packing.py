"""Pack document pieces into training sequences using sum-of-squares bin packing.

Let N(g) be the number of open sequences with a gap of exactly g free tokens. Each piece is placed
to minimise the sum of N(g) squared, which keeps every gap size available for an exact fit.
See Csirik et al., "On the sum-of-squares algorithm for bin packing" (2006).
"""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.salting import salted_join
from ordermill.sources.scratch import materialize

PLACEMENT_COLUMNS = ("sequence_id", "offset")

_NO_SUCH_SEQUENCE = np.iinfo(np.int64).max
_SEQUENCE_BITS = 32


def pack_pieces(
    pieces: DataFrame, capacity: int, shard_pieces: int = 16_384
) -> DataFrame:
    """Add a `sequence_id` and a contiguous `offset` to `pieces` (`doc_id`, `piece`, `length`).

    Pieces are hash-partitioned into shards of about `shard_pieces` rows and packed independently.
    Only keys and lengths are sent to the shards; other columns, such as token ids, are joined
    back. Packing is deterministic for the same rows. Sequence ids are not consecutive.

    Raises an error if a length is null or outside 1 to `capacity`. Duplicate rows and rows with
    null ids are packed as separate pieces. Existing placement columns are overwritten. Empty input
    produces empty output.
    """
    length_error = F.raise_error(
        F.lit(f"the length of a piece must be 1 to {capacity}")
    )
    indexed = materialize(
        pieces.drop(*PLACEMENT_COLUMNS).select(
            F.struct("*").alias("row"),
            F.monotonically_increasing_id().alias("serial"),
            F.when(F.col("length").between(1, capacity), F.col("length"))
            .otherwise(length_error)
            .alias("length"),
        ),
        "pieces",
    )
    num_shards = max(math.ceil(indexed.count() / shard_pieces), 1)
    placements = (
        _with_shuffle_key(indexed, shard_pieces)
        .withColumn("shard", F.pmod("draw", F.lit(num_shards)))
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _pack_shard(shard, capacity),
            "serial long, sequence_id long, offset long",
        )
    )
    return indexed.join(placements, "serial").select("row.*", *PLACEMENT_COLUMNS)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with concatenated `ids`, plus `doc_ids` and `offsets`.

    The number of pieces in a sequence cannot exceed its capacity, so `collect_list` is bounded.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def place_by_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack `lengths` in input order and return their zero-based sequence ids and offsets.

    Ties go to the tightest fit, with a new sequence as the last choice.
    """
    gap_counts = np.zeros(capacity + 1, np.int64)
    open_by_gap = defaultdict(list)
    sequence_ids, offsets = np.empty((2, lengths.size), np.int64)
    num_sequences = 0
    for i, length in enumerate(lengths.tolist()):
        # Change in the sum of squares for each gap >= `length`; the last entry is a new sequence.
        delta = 2 * gap_counts[: capacity + 1 - length] + 1
        delta[0] = 0
        available = gap_counts[length:capacity]
        delta[:-1] = np.where(
            available > 0, delta[:-1] - 2 * available + 1, _NO_SUCH_SEQUENCE
        )
        gap = length + int(delta.argmin())
        if gap == capacity:
            sequence_id = num_sequences
            num_sequences = num_sequences + 1
        else:
            sequence_id = open_by_gap[gap].pop()
            gap_counts[gap] -= 1
        if gap > length:
            open_by_gap[gap - length].append(sequence_id)
            gap_counts[gap - length] += 1
        sequence_ids[i], offsets[i] = sequence_id, capacity - gap
    return sequence_ids, offsets


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack `lengths` with `place_by_squares`, then iteratively repack the least-filled sequences.

    The algorithm reserves gaps for future pieces, which wastes space at the end of the input. Each
    pass finalises all full sequences and at least the fuller half. Returns the packing with the
    fewest sequences.
    """
    sequence_ids, offsets = np.empty((2, lengths.size), np.int64)
    best = (sequence_ids, offsets)
    min_sequences = math.inf
    pending = np.arange(lengths.size)
    num_finalised = 0
    while pending.size:
        assignments, offsets[pending] = place_by_squares(lengths[pending], capacity)
        loads = np.bincount(assignments, lengths[pending])
        load_rank = np.argsort(np.argsort(-loads, kind="stable"))
        sequence_ids[pending] = num_finalised + load_rank[assignments]
        if num_finalised + loads.size < min_sequences:
            best = (sequence_ids.copy(), offsets.copy())
            min_sequences = num_finalised + loads.size
        num_finalised += max(
            math.ceil(loads.size / 2), np.count_nonzero(loads == capacity)
        )
        pending = pending[sequence_ids[pending] >= num_finalised]
    return best


def _with_shuffle_key(indexed: DataFrame, shard_pieces: int) -> DataFrame:
    """Add the shuffle key `draw`: a hash of the piece's key, or of its `serial` for hot keys."""
    keyed = indexed.select(
        "serial", "length", F.xxhash64("row.doc_id", "row.piece").alias("key")
    )
    hot_keys = keyed.groupBy("key").agg(F.count("*").alias("members"))
    hot_keys = materialize(
        hot_keys.where(F.col("members") > shard_pieces // 16 + 1), "crowded"
    )
    shuffle_key = F.when(F.isnull("members"), F.col("key")).otherwise(
        F.xxhash64("serial")
    )
    return salted_join(keyed, hot_keys, "key", "serial", "left").select(
        "serial", "length", shuffle_key.alias("draw")
    )


def _pack_shard(shard: pa.Table, capacity: int) -> pa.Table:
    shard = shard.sort_by([("length", "descending"), ("draw", "ascending")])
    sequence_ids, offsets = pack_lengths(shard["length"].to_numpy(), capacity)
    base_id = shard["shard"][0].as_py() << _SEQUENCE_BITS
    return pa.table(
        {
            "serial": shard["serial"],
            "sequence_id": base_id + sequence_ids,
            "offset": offsets,
        }
    )
