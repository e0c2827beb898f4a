"""Near-duplicate detection: HyperMinHash LSH candidates, verified on the full shingle sets.

1. Each text is sketched. Texts with the same shingle set become one node.
2. Nodes that match on a band share a bucket, whose smallest node is its pivot. All buckets of a
   pivot make up its canopy, so a text is shuffled once per pivot rather than once per band.
3. Canopies are split into blocks of bounded size. Within a block the sketches select the pairs to
   verify, and the task emits only the edges that merge two components.
4. Multi-block canopies are pruned of nodes that have too many unique shingles to match, such as
   pages generated from one template. Among the remaining nodes, blocks outside the largest
   component are compared with all other blocks. No candidate is lost, and pairs within that
   component are skipped, which avoids comparing all pairs in a large cluster of near duplicates.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.hyperminhash import (
    LshBanding,
    SketchTable,
    compute_registers,
    sorted_hashes,
)
from ordermill.llm.overlaps import OverlapTable
from ordermill.llm.salting import salted_join
from ordermill.llm.texts import map_texts, to_utf8_bytes
from ordermill.operators.components import connected_components
from ordermill.operators.joins import lookup_join
from ordermill.sources.scratch import materialize, materialize_job


@dataclass(frozen=True)
class SimilarityConfig:
    """The similarity threshold and candidate search settings.

    Texts match when their `shingle_words`-word shingle sets reach `percent` Jaccard similarity.
    The default 42 bands of 6 registers miss about 3 in a million pairs at exactly 80%, and fewer
    than 1 in 100 million at 85% or above. Raise `precision` and `band_width` together if unrelated
    texts overlap heavily. The block size bounds a task's memory without dropping any pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    precision: int = 8
    band_width: int = 6
    block_texts: int = 256
    block_shingles: int = 131_072

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word at least, and percent must be 1 to 100"
            )
        if not (
            1 <= self.precision <= 11 and 1 <= self.band_width <= 2**self.precision
        ):
            raise ValueError(
                "precision must be 1 to 11, and a band must fit in the sketch"
            )

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the distinct ASCII-lowercased shingles. A text with too few words yields one."""
        words = text.lower().split()
        shifted = (
            words[start:] for start in range(min(self.shingle_words, len(words)))
        )
        return set(map(b" ".join, zip(*shifted, strict=False)))

    def links(
        self, intersection_sizes: np.ndarray, summed_sizes: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs whose exact Jaccard similarity meets the threshold."""
        return 100 * intersection_sizes >= self.percent * (
            summed_sizes - intersection_sizes
        )


def mark_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row (`doc_id`, `text`).

    `component_id` is the smallest id in the connected component, and the row with it is `kept`.
    A null text, or one without words, has no shingles and matches nothing. Rows that share an id
    are each evaluated on their own text, and identical rows get the same result. `component_id` is
    null only if all its ids are null. Other columns are ignored; empty input gives empty output.
    """
    return _compute_duplicate_flags(docs, config).select(
        "key.doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `mark_near_duplicates` keeps, with all their columns unchanged."""
    duplicate_keys = materialize_job(
        docs.sparkSession,
        lambda: _compute_duplicate_flags(docs, config).where("NOT kept").select("key"),
        "dropped",
    )
    rows = docs.select(F.struct("*").alias("row"), _row_key())
    return rows.join(duplicate_keys, "key", "left_anti").select("row.*")


def _row_key() -> Column:
    """Build a row key that tolerates null or duplicate ids. Keys sort by id, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    ).alias("key")


def _compute_duplicate_flags(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    sketches = materialize(
        docs.select(_row_key(), _sketch(config).alias("sketch")).select(
            "key", "sketch.*"
        ),
        "sketches",
    )
    nodes = materialize(_distinct_sets(sketches, config), "nodes")
    components = _components(docs, nodes, config)

    connected = nodes.select("node", "key.doc_id").join(components, "node")
    min_ids = connected.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    labelled = nodes.join(lookup_join(components, min_ids, "component"), "node", "left")
    duplicate_groups = materialize(
        labelled.where("members > 1 OR component IS NOT NULL").select(
            "digest", "members", F.coalesce("smallest", "key.doc_id").alias("smallest")
        ),
        "grouped",
    )
    component_id = F.coalesce("smallest", "key.doc_id")
    return salted_join(sketches, duplicate_groups, "digest", "key", "left").select(
        "key",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("key.doc_id")).alias("kept"),
    )


def _sketch(config: SimilarityConfig) -> Column:
    """Compute the size, 128-bit digest and LSH band keys of each text's shingle set."""

    def make_sketcher() -> Callable[[bytes], tuple]:
        banding = LshBanding(config.precision, config.band_width)

        def sketch_text(text: bytes) -> tuple:
            hashes = sorted_hashes(config.shingles(text))
            bands = banding.keys(compute_registers(hashes, config.precision))
            return hashes.size, xxhash.xxh3_128_digest(hashes), bands

        return sketch_text

    return map_texts(
        "text", make_sketcher, "n_shingles long, digest binary, bands array<long>"
    )


def _distinct_sets(sketches: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign each distinct non-empty set a node id and its fraction of a block (`fills`)."""
    # Cap each text at half a block, so that any two can be compared in one task.
    shingle_fraction = F.least(F.max("n_shingles") / config.block_shingles, F.lit(0.5))
    block_fraction = F.greatest(shingle_fraction, F.lit(1 / config.block_texts))
    return (
        sketches.where("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.count("*").alias("members"),
            F.min("key").alias("key"),
            F.first("bands").alias("bands"),
            F.max("n_shingles").alias("n_shingles"),
            block_fraction.alias("fills"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _components(
    docs: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Label every `node` that has a verified edge with its connected `component`."""
    canopies = materialize(_build_canopies(nodes), "canopies")
    candidates = nodes.join(canopies, "node", "left_semi").select("key", "node")
    texts = materialize(
        docs.select(_row_key(), to_utf8_bytes("text").alias("text"))
        .join(candidates, "key")
        .select("node", "text")
        .distinct(),
        "candidates",
    )

    def find_components(tiles: DataFrame) -> DataFrame:
        edges = (
            tiles.join(texts, "node")
            .groupBy("pivot", "tile")
            .applyInArrow(
                lambda tile: _find_spanning_edges(tile, config), "a long, b long"
            )
        )
        return materialize(connected_components(edges), "components")

    sizes = canopies.groupBy("pivot").agg(F.ceil(F.sum("fills")).alias("blocks"))
    with_sizes = lookup_join(canopies, materialize(sizes, "canopy-sizes"), "pivot")
    intra_block = find_components(_assign_blocks(with_sizes))
    pruned = materialize(
        _prune_candidates(with_sizes.where("blocks > 1"), texts, config), "crowds"
    )
    cross_block = find_components(_block_pairs(pruned, intra_block))

    # Cross-block edges merge intra-block components and connect previously isolated nodes.
    merged = lookup_join(
        intra_block, cross_block.toDF("component", "merged"), "component", "left"
    )
    relabelled = merged.select(
        "node", F.coalesce("merged", "component").alias("component")
    )
    return relabelled.unionByName(cross_block.join(intra_block, "node", "left_anti"))


def _build_canopies(nodes: DataFrame) -> DataFrame:
    """Pair each `node` with every distinct `pivot` of the buckets that it shares with another."""
    buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    pivots = materialize(
        buckets.groupBy("bucket")
        .agg(F.min("node").alias("pivot"), F.count("*").alias("members"))
        .where("members > 1"),
        "pivots",
    )
    pairs = (
        salted_join(buckets, pivots, "bucket", "node")
        .select("pivot", "node")
        .distinct()
    )
    return pairs.join(nodes.select("node", "n_shingles", "fills"), "node")


def _block_index(num_blocks: Column | str) -> Column:
    return F.pmod(F.xxhash64("pivot", "node"), num_blocks)


def _assign_blocks(canopies: DataFrame) -> DataFrame:
    """Hash-partition each canopy into blocks, replicating the pivot to each to connect them."""
    assigned = canopies.withColumn("tile", _block_index("blocks"))
    members = assigned.where("blocks = 1 OR node <> pivot").select(
        "pivot", "tile", "node"
    )
    pivots = (
        assigned.where("blocks > 1")
        .selectExpr("pivot", "tile", "pivot AS node")
        .distinct()
    )
    return members.unionByName(pivots).withColumn("component", F.col("node"))


def _prune_candidates(
    canopies: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Drop the nodes that provably have no match within their canopy.

    At threshold t, sets of sizes m and n match only if they share t / (1 + t) * (m + n) shingles,
    and shingles unique to one node cannot be shared. The smaller set of a match must thus have
    enough for a partner of its own size, and the smallest such set bounds every partner's size.
    """

    def hash_shingles(text: bytes) -> np.ndarray:
        return sorted_hashes(config.shingles(text)).view(np.int64)

    hashes = map_texts("text", lambda: hash_shingles, "array<long>")
    unique_counts = materialize(
        texts.join(canopies, "node", "left_semi")
        .select("node", F.explode(hashes).alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("node").alias("node"))
        .where("holders = 1")
        .groupBy("node")
        .agg(F.count("*").alias("private")),
        "private",
    )
    size = F.col("n_shingles")
    percent = config.percent
    max_overlap = size - F.coalesce("private", F.lit(0))

    def can_match(partner_size: Column) -> Column:
        return (100 + percent) * max_overlap >= percent * (
            size + F.greatest(partner_size, max_overlap)
        )

    with_counts = canopies.join(unique_counts, "node", "left")
    min_sizes = (
        with_counts.where(can_match(size))
        .groupBy("pivot")
        .agg(F.min(size).alias("partner"))
    )
    candidates = lookup_join(with_counts, min_sizes, "pivot").where(
        can_match(F.col("partner"))
    )
    return candidates.select("pivot", "node", "fills")


def _block_pairs(canopies: DataFrame, components: DataFrame) -> DataFrame:
    """Split canopies into two-block tiles that cover all node pairs from different components."""
    labelled = canopies.join(components, "node", "left").select(
        "pivot", "node", "fills", F.coalesce("component", "node").alias("component")
    )
    layouts = materialize(
        labelled.groupBy("pivot", "component")
        .agg(F.sum("fills").alias("fills"))
        .groupBy("pivot")
        .agg(
            F.count("*").alias("components"),
            F.max_by("component", "fills").alias("largest"),
            F.ceil(F.max("fills")).alias("inner_blocks"),
            F.ceil(F.sum("fills") - F.max("fills")).alias("outer_blocks"),
        )
        .where("components > 1"),
        "layouts",
    )
    in_largest = F.col("component") == F.col("largest")
    outer_blocks = F.col("outer_blocks")
    block = F.when(in_largest, outer_blocks + _block_index("inner_blocks"))
    num_partners = F.when(in_largest, outer_blocks).otherwise(
        outer_blocks + F.col("inner_blocks")
    )
    return (
        lookup_join(labelled, layouts, "pivot")
        .withColumn("block", block.otherwise(_block_index(outer_blocks)))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_partners - 1)))
        .where("block <> partner")
        .selectExpr(
            "pivot", "sort_array(array(block, partner)) AS tile", "node", "component"
        )
    )


def _find_spanning_edges(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Return the edges that merge a tile's components, skipping pairs already connected."""
    shingle_sets, registers = [], []
    for text in tile["text"]:
        shingles = config.shingles(text.as_py())
        shingle_sets.append(pa.array(list(shingles), pa.large_binary()))
        registers.append(compute_registers(sorted_hashes(shingles), config.precision))
    overlaps = OverlapTable(shingle_sets)
    sizes = overlaps.sizes
    sketches = SketchTable(np.stack(registers), sizes)

    components = tile["component"].to_numpy().copy()
    edges = []
    for i in range(tile.num_rows):
        component = components[i]
        unconnected = i + np.flatnonzero(components[i:] != component)
        if not unconnected.size:
            continue
        candidates = sketches.plausible(i, unconnected, config.percent / 100)
        matches = candidates[
            config.links(overlaps.shared(i, candidates), sizes[i] + sizes[candidates])
        ]
        for other_component in set(components[matches].tolist()):
            edges.append((component, other_component))
            components[components == other_component] = component
    a, b = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})
