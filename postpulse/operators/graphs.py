"""Iterative graph algorithms built from joins and aggregations.

Nodes have an ``id`` column and edges are distinct ``src``, ``dst`` pairs. To handle skew from hubs,
every aggregation starts map-side and every join with the edges goes through ``lookup_join``.
"""

import itertools
import logging
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions import aggregates as agg
from postpulse.functions.expressions import null_to_zero
from postpulse.operators.frames import union_by_name
from postpulse.operators.joins import (
    fits_broadcast,
    fits_repeated_broadcast,
    lookup_join,
    repeated_lookup,
)
from postpulse.sources.workspace import (
    checkpoint,
    checkpoint_and_aggregate,
    materialize,
)

_EXTRAPOLATION_STEP = 10
_LEVELS_PER_MERGE = 8

_log = logging.getLogger(__name__)


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return every edge and its reverse, preserving any other columns."""
    attributes = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.select(
        F.stack(F.lit(2), "src", "dst", "dst", "src").alias("src", "dst"), *attributes
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute each node's ``in_degree`` and its PageRank ``rank`` to a relative ``tolerance``.

    Ranks sum to 1, and dangling nodes distribute their rank across all nodes. There is no iteration
    limit: the loop runs until the error bound on every rank is within the tolerance.
    """
    edges = checkpoint(edges)
    dangling = agg.sum_if(F.col("out_degree") == 0, "rank").alias("dangling")
    ranks, metrics = checkpoint_and_aggregate(
        _init_degrees_and_ranks(nodes, edges), agg.count("nodes"), dangling
    )
    node_count = max(metrics["nodes"], 1)
    error = _error_bound(node_count, damping).alias("error")

    can_broadcast = fits_repeated_broadcast(ranks.select("id", "rank"))
    with repeated_lookup(edges, ["src"], can_broadcast) as join_edges:
        for iteration in itertools.count(1):
            base_rank = 1 - damping + damping * metrics["dangling"] / node_count
            contribs = ranks.selectExpr(
                "id AS src", "try_divide(rank, out_degree) AS share"
            )
            updated_ranks = _update_ranks(
                ranks, join_edges(contribs), base_rank, damping
            )
            ranks, metrics = checkpoint_and_aggregate(updated_ranks, dangling, error)
            _log.info(
                "after step %d the error is at most %.3g", iteration, metrics["error"]
            )
            if metrics["error"] <= tolerance:
                break
            if iteration == _EXTRAPOLATION_STEP:
                ranks, metrics = checkpoint_and_aggregate(
                    _extrapolate(ranks, damping), dangling
                )
    return ranks.select("id", "in_degree", (F.col("rank") / node_count).alias("rank"))


def _init_degrees_and_ranks(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute each node's degrees and initial rank. Ranks have a mean of 1 while iterating."""
    endpoints = edges.selectExpr("stack(2, src, true, dst, false) AS (id, outgoing)")
    outgoing = F.col("outgoing")
    return (
        union_by_name(nodes.select("id"), endpoints)
        .groupBy("id")
        .agg(
            F.count_if(outgoing).alias("out_degree"),
            F.count_if(~outgoing).alias("in_degree"),
        )
        .withColumns({"previous": F.lit(1.0), "rank": F.lit(1.0)})
    )


def _update_ranks(
    ranks: DataFrame, contribs: DataFrame, base_rank: float, damping: float
) -> DataFrame:
    """Compute new ranks from incoming contributions, keeping the previous two iterations' ranks."""
    return (
        union_by_name(ranks, contribs.selectExpr("dst AS id", "share"))
        .groupBy("id")
        .agg(
            *agg.sum_columns("out_degree", "in_degree"),
            F.sum("previous").alias("two_back"),
            F.sum("rank").alias("previous"),
            (base_rank + damping * null_to_zero(F.sum("share"))).alias("rank"),
        )
    )


def _extrapolate(ranks: DataFrame, damping: float) -> DataFrame:
    """Speed up the slow convergence of node pairs that link only to each other.

    See Haveliwala et al., "Computing PageRank using Power Extrapolation" (2003).
    """
    decay = damping**2
    return ranks.withColumn(
        "rank", (F.col("rank") - decay * F.col("two_back")) / (1 - decay)
    )


def _error_bound(node_count: int, damping: float) -> Column:
    """Return an aggregate that bounds the relative error of all ranks from their latest deltas.

    A delta keeps propagating along paths. The part that is small relative to the teleport term
    stays equally small relative to every rank. The part that is small relative to the node's own
    rank can grow by the mean length of the paths contributing to a rank, at most ``horizon``.
    """
    horizon = math.log(node_count / (1 - damping)) / -math.log(damping) + 1 / (
        1 - damping
    )
    delta = F.abs(F.col("rank") - F.col("previous"))
    return 2 * null_to_zero(F.max(delta / (1 - damping + F.abs("rank") / horizon)))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``id`` to the minimum id in its ``component``, omitting the minimum node itself.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (SoCC 2014), so a chain of n nodes takes about log n passes.
    """
    graph = materialize(_canonicalize_edges(edges))
    can_broadcast = fits_broadcast(graph)
    while not _is_star_forest(graph):
        neighbors = _with_min_neighbor(add_reverse_edges(graph), can_broadcast)
        large_star = neighbors.filter("dst > src").selectExpr(
            "dst AS src", "least AS dst"
        )
        neighbors = _with_min_neighbor(
            checkpoint(_canonicalize_edges(large_star)), can_broadcast
        )
        small_star = neighbors.selectExpr(
            "IF(dst = least, src, dst) AS src", "least AS dst"
        )
        graph = materialize(_canonicalize_edges(small_star))
    return graph.toDF("id", "component")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    oriented = edges.select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    )
    return oriented.filter("src <> dst").distinct()


def _with_min_neighbor(edges: DataFrame, can_broadcast: bool) -> DataFrame:
    min_neighbors = edges.groupBy("src").agg(
        F.least("src", F.min("dst")).alias("least")
    )
    return lookup_join(edges, min_neighbors, ["src"], small=can_broadcast)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower-id neighbor has exactly one edge."""
    by_node = add_reverse_edges(edges).groupBy("src")
    nodes = by_node.agg(agg.count("links"), F.min("dst").alias("least"))
    return nodes.filter("least < src AND links > 1").isEmpty()


def shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``hops`` and the minimum predecessor ``via`` per ``id`` reachable from the sources.

    Uses breadth-first search with no depth limit. ``edges`` is read once per level.
    """
    start = sources.selectExpr("id", "0 AS hops", "nullif(id, id) AS via")
    frontier, metrics = checkpoint_and_aggregate(start, agg.count("nodes"))
    # No frontier is larger than the edges. If they are too large to broadcast, check each frontier.
    can_broadcast = fits_broadcast(edges) or None
    levels = [frontier]
    while metrics["nodes"]:
        predecessors = frontier.selectExpr("id AS src", "hops + 1 AS hops")
        next_frontier = (
            lookup_join(edges, predecessors, ["src"], small=can_broadcast)
            .groupBy(F.col("dst").alias("id"))
            .agg(F.min("hops").alias("hops"), F.min("src").alias("via"))
            .join(union_by_name(*levels), "id", "left_anti")
        )
        frontier, metrics = checkpoint_and_aggregate(next_frontier, agg.count("nodes"))
        if len(levels) == _LEVELS_PER_MERGE:
            levels = [materialize(union_by_name(*levels))]
        levels.append(frontier)
    return union_by_name(*levels)
