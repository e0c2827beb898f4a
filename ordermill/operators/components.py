"""Connected components by randomized contraction.

Each iteration labels every node with a nearby node, chosen by a new random ordering, and rewrites
the edges in terms of those labels. The graph shrinks by a constant factor on average, so the
iteration count is logarithmic regardless of diameter, and each iteration is cheaper than the last.
See Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.operators.joins import lookup_join
from ordermill.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a `component` to each node of the undirected edges (`a`, `b`), ignoring self-loops.

    The label is an arbitrary node of the component. Node ids must be orderable and non-null.
    """
    edges = materialize(_simplified(edges), "edges")
    levels = []
    while not edges.isEmpty():
        labels = materialize(_propagate_labels(edges, seed=len(levels)), "labels")
        levels.append(labels)
        contracted = _relabel_nodes(_relabel_nodes(edges, "a", labels), "b", labels)
        edges = materialize(_simplified(contracted), "edges")
    if not levels:
        return edges.selectExpr("a AS node", "b AS component")

    # Resolve labels backwards from the smallest graph so that each level is joined only once.
    resolved = levels.pop()
    for labels in reversed(levels):
        resolved = _relabel_nodes(labels, "component", resolved)
    return resolved


def linked_groups(
    memberships: DataFrame, member_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Assign a `component` to each distinct member, connecting members that share a group key.

    Each member is connected only to its group's minimum member, so the edge count is linear in
    group size. Group keys containing a null produce no edges.
    """
    valid_memberships = memberships.dropna(subset=list(group_cols))
    hubs = valid_memberships.groupBy(*group_cols).agg(
        F.min(member_col).alias("a"), F.max(member_col).alias("last")
    )
    star_edges = lookup_join(valid_memberships, hubs.where("a <> last"), group_cols)
    components = connected_components(
        star_edges.select("a", F.col(member_col).alias("b"))
    )

    members = memberships.select(member_col).distinct()
    labelled = members.join(
        components.withColumnRenamed("node", member_col), member_col, "left"
    )
    return labelled.withColumn("component", F.coalesce("component", member_col))


def _simplified(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _propagate_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the lower-ranked of its minimum neighbour and that node's own minimum.

    The second hop contracts a star in one iteration and resolves nodes that select each other.
    """

    def rank_key(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(node_col, F.lit(seed)).alias("rank"),
            F.col(node_col).alias("node"),
        )

    directed_edges = edges.selectExpr(
        "inline(array((a AS node, b AS other), (b AS node, a AS other)))"
    )
    first_hop = directed_edges.groupBy("node").agg(
        F.min(rank_key("other"))["node"].alias("pick")
    )
    second_hop = first_hop.selectExpr("node AS pick", "pick AS second_pick")
    label = F.least(rank_key("pick"), rank_key("second_pick"))["node"]
    return lookup_join(first_hop, second_hop, "pick", "left").select(
        "node", label.alias("component")
    )


def _relabel_nodes(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in `node_col` with their labels, leaving unlabelled nodes unchanged."""
    lookup = labels.select(
        F.col("node").alias(node_col), F.col("component").alias("_label")
    )
    joined = lookup_join(df, lookup, node_col, "left")
    return joined.withColumn(node_col, F.coalesce("_label", node_col)).select(
        *df.columns
    )
