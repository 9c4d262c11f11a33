"""Connected components and PageRank as joins and aggregates over edge tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.frames import explode_records, union_all
from starloom.operators.joins import HotKeys, is_broadcastable, salted_join
from starloom.scratch import materialize

_HUB_NODE = -1
_STEPS_PER_SMALL_QUERY = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of a two-column edge table as (node, component) rows.

    `component` is the smallest node in the component; that node gets no row of its own. Uses the
    alternating large-star / small-star algorithm (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014): the number of iterations is logarithmic in the path length, and
    the edge count never grows.
    """
    node_pairs = edges.toDF("a", "b").filter("a <> b")
    oriented_edges = node_pairs.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")
    )
    oriented_edges = materialize(oriented_edges.distinct())
    while not _is_star_forest(oriented_edges):
        oriented_edges = materialize(
            _small_star(_large_star(oriented_edges), HotKeys(oriented_edges, ["node"]))
        )
    return oriented_edges.withColumnRenamed("other", "component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    node, other = F.col("node"), F.col("other")
    return edges.select(
        explode_records(
            [{"node": node, "other": other}, {"node": other, "other": node}]
        )
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    grouped = _symmetrize_edges(edges).groupBy("node")
    violation_flags = grouped.agg(
        F.expr("count(*) > 1 AND bool_or(other < node)").alias("tangled")
    )
    return violation_flags.filter("tangled").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("other")).toDF("other", "least")
    joined_df = salted_join(edges, min_neighbours, ["other"], spread_by=["node"])
    return joined_df.select("node", F.coalesce("least", "other").alias("other"))


def _small_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("least"))
    joined_df = salted_join(
        edges, min_neighbours, ["node"], "inner", spread_by=["other"], hot=hot_keys
    )
    return joined_df.selectExpr(
        "IF(other = least, node, other) AS node", "least AS other"
    ).distinct()


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank as (node, score) rows.

    `nodes` is a single column of distinct nodes, and `edges` is (source, target, weight). Scores
    are initialized uniformly and always sum to 1. A dangling node (one with no outgoing edges)
    distributes its score uniformly across all nodes.
    """
    out_weights = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("outflow")
    )
    teleport_prob = F.when(F.isnull("outflow"), 1.0).otherwise(1 - damping)
    node_attrs = (
        nodes.toDF("node")
        .join(out_weights, "node", "left")
        .withColumn("spread", teleport_prob)
    )
    indexed_nodes = materialize(
        node_attrs.withColumn("id", F.monotonically_increasing_id())
    )
    uniform_prob = 1 / max(indexed_nodes.count(), 1)
    transitions = materialize(
        _transition_probabilities(indexed_nodes, edges, uniform_prob, damping)
    )

    initial_scores = [
        {"source": F.col("id"), "score": uniform_prob},
        {"source": _HUB_NODE, "score": F.col("spread") * uniform_prob},
    ]
    scores = (
        indexed_nodes.select(explode_records(initial_scores))
        .groupBy("source")
        .agg(F.sum("score").alias("score"))
    )
    hot_keys = HotKeys(transitions, ["source"])
    # Materialized scores have a known size; if they can be broadcast, the edges are never shuffled.
    steps_per_query = _STEPS_PER_SMALL_QUERY if is_broadcastable(transitions) else 1
    for step in range(1, iterations + 1):
        contributions = salted_join(
            transitions, scores, ["source"], "inner", spread_by=["target"], hot=hot_keys
        )
        scores = (
            contributions.groupBy("target")
            .agg(F.expr("sum(score * share)"))
            .toDF("source", "score")
        )
        if step % steps_per_query == 0 and step < iterations:
            scores = materialize(scores)
    return indexed_nodes.join(scores.withColumnRenamed("source", "id"), "id").select(
        "node", "score"
    )


def _transition_probabilities(
    nodes: DataFrame, edges: DataFrame, uniform_prob: float, damping: float
) -> DataFrame:
    """Return (source, target, share): the fraction of a source's score sent to a target per step.

    A virtual hub node holds the teleport mass that the next step distributes uniformly, which is
    the `spread` fraction of every node's score. Each contribution to a node is therefore also sent
    to the hub, scaled by that node's `spread`. Each step is then one join and one sum, with no
    global aggregate in between.
    """
    sources = nodes.selectExpr("node AS source", "id AS source_id", "outflow")
    targets = nodes.selectExpr("node AS target", "id", "spread")
    edge_prob = (F.col("weight") / F.col("outflow") * damping).alias("share")
    out_edges = salted_join(edges, sources, ["source"], "inner")
    indexed_edges = salted_join(
        out_edges, targets, ["target"], "inner", hot=HotKeys(edges, ["target"])
    )
    hub_edges = nodes.withColumns(
        {"source_id": F.lit(_HUB_NODE), "share": F.lit(uniform_prob)}
    )
    in_edges = union_all(
        [indexed_edges.select("source_id", "id", "spread", edge_prob), hub_edges]
    )
    share = F.col("share")
    target_records = [
        {"target": F.col("id"), "share": share},
        {"target": _HUB_NODE, "share": share * F.col("spread")},
    ]
    transitions = in_edges.select(
        F.col("source_id").alias("source"), explode_records(target_records)
    )
    aggregated_df = transitions.groupBy("source", "target").agg(
        F.sum("share").alias("share")
    )
    # Partition by target so that each step can sum contributions map-side before the shuffle.
    return aggregated_df.hint("rebalance", "target")
