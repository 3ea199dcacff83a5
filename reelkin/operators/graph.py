"""Iterative algorithms on the movie similarity graph, with periodic checkpointing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.operators.joins import lookup
from reelkin.session import materialize, materialize_as_table

STEPS_PER_CHECKPOINT = 5


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to its connected ``component``, labeled by the minimum node id.

    ``links`` must satisfy ``low < high``. Component roots are omitted from the result. Alternating
    large-star and small-star steps (Kiveris et al. 2014) converge quickly even on very long chains.
    """
    links = materialize(links.distinct())
    while not _is_star_forest(links):
        links = materialize_as_table(_small_star(materialize(_large_star(links))))
    return links.select(F.col("high").alias("node"), F.col("low").alias("component"))


def pagerank(
    nodes: DataFrame, neighbors: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return the PageRank ``weight`` of each ``id``. Dangling nodes get a self-loop."""
    node_count = max(nodes.count(), 1)
    targets = neighbors.groupBy("id").agg(
        F.collect_list("neighbor_id").alias("targets")
    )
    adjacency = nodes.select("id").join(targets, "id", "left")
    targets = F.coalesce("targets", F.array("id"))
    # An extra zero-weight self-loop keeps nodes with no incoming edges in the result.
    targets_with_self = F.concat(F.array("id"), targets).alias("targets")
    links = materialize(
        adjacency.select("id", F.size(targets).alias("degree"), targets_with_self)
    )
    edge_weight = F.when(F.col("pos") > 0, 1 / F.col("degree")).otherwise(0.0)

    ranks = nodes.select("id", F.lit(1 / node_count).alias("weight"))
    new_rank = (1 - damping) / node_count + damping * F.sum(
        F.col("weight") * edge_weight
    )
    for step in range(iterations):
        if step and step % STEPS_PER_CHECKPOINT == 0:
            ranks = materialize(ranks)
        # Explode after the join so that it sorts one row per node instead of one per edge.
        joined_df = links.join(ranks.hint("merge"), "id")
        messages = joined_df.select(
            "weight", "degree", F.posexplode("targets").alias("pos", "id")
        )
        ranks = messages.groupBy("id").agg(new_rank.alias("weight"))
    return ranks


def shortest_path_lengths(start: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` from any id in ``start`` to each reachable ``id``."""
    links = neighbors.select(
        "id", F.col("neighbor_id").alias("target"), F.lit(1).alias("length")
    )
    links = materialize(links)
    nodes = links.select("target").union(start.select("id")).distinct()
    edges = materialize(links.union(nodes.select("target", "target", F.lit(0))))

    distances = start.select("id", F.lit(0).alias("hops"))
    depth = 0
    min_hops = F.min(F.col("hops") + F.col("length")).alias("hops")
    while not distances.filter(F.col("hops") == depth).isEmpty():
        for _ in range(STEPS_PER_CHECKPOINT):
            # Self-loops preserve known distances; only frontier nodes propagate to neighbors.
            messages = _propagate_along_edges(edges, distances).filter(
                (F.col("length") == 0) | (F.col("hops") == depth)
            )
            distances = messages.groupBy("id").agg(min_hops)
            depth = depth + 1
        distances = materialize(distances)
    return distances


def _propagate_along_edges(edges: DataFrame, values: DataFrame) -> DataFrame:
    """Propagate values to each edge's target ``id``. Iterations reuse the shuffle of the edges."""
    return edges.join(values.hint("merge"), "id").withColumn("id", F.col("target"))


def _large_star(links: DataFrame) -> DataFrame:
    """Relink each node's higher neighbors to the minimum of the node and its neighbors."""
    min_neighbors = links.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    joined_df = lookup(links, min_neighbors, "low")
    return joined_df.select(F.coalesce("lowest", "low").alias("low"), "high").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Relink each node and its lower neighbors to its minimum neighbor."""
    min_neighbors = links.groupBy("high").agg(F.min("low").alias("lowest"))
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        lookup(links, min_neighbors, "high")
        .select("lowest", new_high)
        .toDF("low", "high")
        .distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a lower neighbor has degree 1."""
    endpoints = links.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    violates_star = (F.count("*") > 1) & (F.max("is_high") == 1)
    return (
        endpoints.groupBy("node")
        .agg(violates_star.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
