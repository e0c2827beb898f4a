"""Nearest-neighbour search by inner product, using one vantage-point tree per shard.

Vectors are hash-partitioned by id into shards, and queries into blocks, so clusters of similar
vectors cannot cause skew. Every block is searched against every shard's tree, and the results are
merged into the top k for each query. Nothing is broadcast.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.vantage_tree import NO_ID, VantageTree


@dataclass(frozen=True)
class TreeSearchConfig:
    """Settings for building and searching the trees.

    A `relaxation` of 1 is exact. Higher values prune more branches, and the k-th neighbour found
    is at most that many times as far as the true one. That does not bound recall: in the tree, one
    vector with a large norm makes all the others roughly equidistant from a query.

    A shard and a query block hold at most about `shard_values` and `block_values` numbers,
    which bounds a task's memory.
    """

    relaxation: float = 1.0
    leaf_size: int = 256
    shard_values: int = 4_000_000
    block_values: int = 1_000_000
    min_shards: int = 8

    def __post_init__(self) -> None:
        if self.relaxation < 1 or self.leaf_size < 1:
            raise ValueError("relaxation and leaf_size must be 1 or more")


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    config: TreeSearchConfig = TreeSearchConfig(),
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for the top `k` neighbours found per query.

    Both inputs have an integer `vec_id` and an `embedding`. The score is the inner product in
    double precision; ties go to the smaller id, and a query never matches its own id.

    A row is dropped if its id is null, or its vector is null, zero or contains a null or
    non-finite value. Duplicate ids keep their smallest vector. Only vectors of equal dimension
    are compared. Other columns are ignored; if either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be 1 or more")
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    num_shards = max(
        _compute_partition_count(vectors, config.shard_values), config.min_shards
    )
    num_blocks = _compute_partition_count(queries, config.block_values)
    tile_keys = ("dimensions", "shard", "block")
    candidates = (
        _partition_and_replicate(vectors, "shard", num_shards, "block", num_blocks)
        .groupBy(*tile_keys)
        .cogroup(
            _partition_and_replicate(
                queries, "block", num_blocks, "shard", num_shards
            ).groupBy(*tile_keys)
        )
        .applyInArrow(
            lambda shard, block: _search_tile(shard, block, k, config),
            "query_id long, vec_id long, score double",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def recall(retrieved: DataFrame, exact: DataFrame) -> float | None:
    """Return the fraction of `exact` neighbours in `retrieved`, or None if `exact` is empty."""
    join_keys = ["query_id", "vec_id"]
    hits = exact.select(join_keys).join(
        retrieved.select(*join_keys, F.lit(1.0).alias("hit")), join_keys, "left"
    )
    return hits.agg(F.avg(F.coalesce("hit", F.lit(0.0)))).first()[0]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(F.col("vec_id").cast("long"), "embedding")
    # NaN sorts above infinity, so the minimum and maximum reveal any non-finite value.
    max_abs = F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
    has_no_nulls = ~F.exists("embedding", F.isnull)
    return typed.where(
        F.isnotnull("vec_id") & has_no_nulls & (max_abs > 0) & (max_abs < math.inf)
    )


def _compute_partition_count(df: DataFrame, values_per_partition: int) -> int:
    total_values = df.agg(F.sum(F.size("embedding"))).first()[0] or 1
    return math.ceil(total_values / values_per_partition)


def _partition_and_replicate(
    df: DataFrame,
    partition_column: str,
    num_partitions: int,
    replica_column: str,
    num_replicas: int,
) -> DataFrame:
    """Deduplicate and hash-partition by id, then replicate each row `num_replicas` times."""
    return (
        df.groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
        .withColumn("dimensions", F.size("embedding"))
        .withColumn(
            partition_column,
            F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int"),
        )
        .withColumn(
            replica_column, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
    )


def _search_tile(
    shard: pa.Table, block: pa.Table, k: int, config: TreeSearchConfig
) -> pa.Table:
    if not (shard.num_rows and block.num_rows):
        empty_ids = np.empty(0, np.int64)
        return pa.table(
            {"query_id": empty_ids, "vec_id": empty_ids, "score": np.empty(0)}
        )
    query_ids, queries = _to_ids_and_matrix(block)
    tree = VantageTree(*_to_ids_and_matrix(shard), config.leaf_size)
    ids, scores = tree.search(
        query_ids, queries, min(k, shard.num_rows), config.relaxation
    )
    rows, cols = np.nonzero(ids != NO_ID)
    return pa.table(
        {
            "query_id": query_ids[rows],
            "vec_id": ids[rows, cols],
            "score": scores[rows, cols],
        }
    )


def _to_ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), values.astype(np.float64).reshape(
        table.num_rows, -1
    )
