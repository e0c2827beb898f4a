"""Helpers for joining large tables with potentially skewed keys to lookup tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.frames import estimate_input_bytes

BROADCAST_LIMIT_BYTES = 1024**2

# Minimum lookup-to-batch size ratio at which prefiltering the lookup is worthwhile.
_PREFILTER_SIZE_RATIO = 50

# The Bloom filter over a batch's keys has at most 2^22 words, which bounds its broadcast size. Each
# key sets five bits in one word. The false positive rate is under 1% for up to 20 million keys.
_BLOOM_WORD_BITS = 22
_BLOOM_BITS_PER_KEY = 5


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the input files are small; otherwise let Spark pick the strategy."""
    return F.broadcast(df) if estimate_input_bytes(df) <= BROADCAST_LIMIT_BYTES else df


def prefilter_lookup(batch: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Filter the lookup to the batch's keys if it is much larger than the batch.

    A left join cannot broadcast its left side, so it would shuffle the whole lookup for every
    batch. This semi-join lets Spark broadcast the batch's keys instead, if they are few enough.
    """
    if estimate_input_bytes(lookup) < _PREFILTER_SIZE_RATIO * estimate_input_bytes(
        batch
    ):
        return lookup
    return lookup.join(batch.select(key).distinct(), key, "left_semi")


def filter_by_batch_keys(
    batch: DataFrame, stored: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Filter a large table to the batch's keys without shuffling the whole table.

    A Bloom filter of the batch's keys prefilters rows during the scan. An oversized batch causes
    more false positives, but the exact join that follows removes them, so the result is the same.
    """
    key_hash = F.xxhash64(*key_cols)
    word_index = F.shiftrightunsigned(key_hash, 64 - _BLOOM_WORD_BITS)
    bit_positions = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63) for n in range(_BLOOM_BITS_PER_KEY)
    )
    bit_masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos.cast("int"))
        for pos in bit_positions
    )
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)

    bloom_filter = batch.groupBy(word_index.alias("_word")).agg(
        F.bit_or(key_mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        key_mask.bitwiseAND(F.col("_bits")) == key_mask
    )
    candidates = stored.join(F.broadcast(bloom_filter), might_contain, "left_semi")
    return lookup_join(
        candidates, batch.select(*key_cols).distinct(), key_cols, "semi"
    ).select(*stored.columns)


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with potentially skewed keys to a lookup with few rows per key.

    Adaptive query execution broadcasts the lookup if it is small and otherwise splits skewed
    partitions across tasks. It skips the split when the join shares its partitioning with an
    upstream or downstream aggregation, such as a per-key total. Adding the key's hash to the join
    keys gives the join its own partitioning, so skew join optimization stays available. The hash
    is type-dependent, so each join key must have the same type on both sides.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.xxhash64(*join_keys)
    left, right = (side.withColumn("_key_hash", key_hash) for side in (df, lookup))
    return left.join(right, ["_key_hash", *join_keys], how).drop("_key_hash")
