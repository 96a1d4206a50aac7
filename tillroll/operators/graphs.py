"""Connected components and PageRank implemented with joins and aggregations.

Adjacency lists are never collected, so there is no limit on node degree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.frames import lookup_join, union_all
from tillroll.scratch import IterativeCheckpoint, materialize

_CHECKPOINT_INTERVAL = 5


def connected_components(links: DataFrame) -> DataFrame:
    """Return (`node`, `component`) for nodes connected by undirected (`source`, `target`) links.

    Each component is identified by its smallest node. Uses the alternating large-star/small-star
    algorithm (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014), whose
    iteration count grows logarithmically with path length.
    """
    checkpoint = IterativeCheckpoint()
    edges = checkpoint.advance(
        links.filter("source <> target")
        .selectExpr("greatest(source, target) AS high", "least(source, target) AS low")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoint.advance(_small_star(_large_star(edges)))
    return edges.selectExpr(
        "explode(array(high, low)) AS node", "low AS component"
    ).distinct()


def page_rank(
    nodes: DataFrame, links: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return (`node`, `score`) after a fixed number of PageRank iterations from uniform scores.

    `links` has `source`, `target` and `weight` columns. A dangling node distributes its score
    uniformly over all nodes. Uniformly distributed score is routed through a virtual node with a
    null id, so each iteration is one join and one aggregation, with no total to collect in between.
    """
    if iterations < 1:
        raise ValueError("PageRank needs at least one iteration")
    node_count = max(nodes.count(), 1)
    transitions = materialize(_moves(nodes, links, damping, node_count))

    checkpoint = IterativeCheckpoint()
    scores = transitions.filter("source IS NULL").selectExpr(
        "target AS source", "share AS held"
    )
    for iteration in range(2, iterations + 1):
        scores = (
            lookup_join(transitions, scores, ["source"], nulls_match=True)
            .groupBy(F.col("target").alias("source"))
            .agg(F.expr("sum(held * share) AS held"))
        )
        if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
            scores = checkpoint.advance(scores)

    teleport_mass = scores.filter("source IS NULL").select("held").scalar()
    return nodes.join(
        scores.withColumnRenamed("source", "node"), "node", "left"
    ).select("node", (F.zeroifnull("held") + teleport_mass / node_count).alias("score"))


def _moves(
    nodes: DataFrame, links: DataFrame, damping: float, node_count: int
) -> DataFrame:
    """Compute the transition probabilities between nodes, including the virtual null node."""
    out_weights = links.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    link_transitions = lookup_join(links, out_weights, ["source"]).select(
        "source",
        "target",
        (damping * F.col("weight") / F.col("outgoing")).alias("share"),
    )
    teleport_probability = F.when(F.col("outgoing").isNull(), 1.0).otherwise(
        1 - damping
    )
    teleport_transitions = (
        nodes.selectExpr("node AS source")
        .join(out_weights, "source", "left")
        .select("source", teleport_probability.alias("share"))
    )
    from_nodes = union_all([link_transitions, teleport_transitions])
    from_null_node = from_nodes.groupBy("target").agg(
        (F.sum("share") / node_count).alias("share")
    )
    return union_all([from_nodes, from_null_node])


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, min_neighbours, ["low"], "left").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return (
        lookup_join(edges, _min_neighbours(edges), ["high"])
        .selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, has_lower)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.bool_or("has_lower").alias("has_lower")
    )
    return degrees.filter("has_lower AND degree > 1").isEmpty()
