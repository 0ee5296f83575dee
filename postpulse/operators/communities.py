"""Louvain community detection, based on Blondel et al. (J. Stat. Mech. 2008).

Each node moves to the neighboring community with the highest modularity gain. Each community is
then collapsed into one node and the process repeats. Modularity discounts the edges that a large
community gets by chance, so hubs do not absorb the whole graph as in plain label propagation.
"""

import itertools
import logging
from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions import aggregates as agg
from postpulse.operators.frames import union_by_name
from postpulse.operators.graphs import add_reverse_edges
from postpulse.operators.joins import (
    fits_repeated_broadcast,
    prepare_lookup_join,
    repeated_lookup,
)
from postpulse.sources.workspace import checkpoint, materialize

_log = logging.getLogger(__name__)


def detect_communities(
    edges: DataFrame, resolution: float = 1.0, tolerance: float = 0.005
) -> DataFrame:
    """Return each node ``id`` and its ``community``. Edges need a ``weight``; direction is ignored.

    A lower ``resolution`` gives fewer, larger communities. Sweeps and aggregation levels repeat
    until one improves modularity by less than ``tolerance``. Termination is guaranteed because
    modularity cannot exceed 1. The result is deterministic.

    Moving all nodes at once would make neighbors oscillate. To prevent this, each sweep skips a
    different third of the nodes, and an aggregated node may only join a larger community.
    """
    graph = _merge_parallel_edges(add_reverse_edges(edges))
    total_weight = graph.agg(F.sum("weight")).first()[0] or 1
    small = _can_broadcast_nodes(graph)
    least_gain = tolerance * total_weight
    move_nodes = partial(
        _move_nodes, chance=resolution / total_weight, least_gain=least_gain
    )

    active_filters = (
        F.pmod(F.hash("id", F.lit(sweep)), F.lit(3)) > 0 for sweep in itertools.count()
    )
    assignments, gain = move_nodes(graph, active_filters, small=small)
    node_communities = assignments
    while gain >= least_gain:
        _log.info("a level raised the modularity by %.4f", gain / total_weight)
        for endpoint in ("src", "dst"):
            graph = _relabel(graph, endpoint, assignments, small)
        graph = _merge_parallel_edges(graph)
        small = small or _can_broadcast_nodes(graph)
        larger_community_filters = itertools.repeat(F.expr("(volume, community) > own"))
        assignments, gain = move_nodes(graph, larger_community_filters, small=small)
        node_communities = checkpoint(
            _relabel(node_communities, "community", assignments, small)
        )
    return node_communities


def _can_broadcast_nodes(graph: DataFrame) -> bool:
    """Return whether tables with one row per node are small enough to broadcast in every sweep."""
    return fits_repeated_broadcast(graph.dropDuplicates(["src"]))


def _merge_parallel_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.groupBy("src", "dst").agg(*agg.sum_columns("weight")))


def _relabel(
    df: DataFrame, column: str, assignments: DataFrame, small: bool
) -> DataFrame:
    relabeled = prepare_lookup_join(df, [column], small)(
        df, assignments.toDF(column, "_group")
    )
    return relabeled.withColumn(column, F.col("_group")).select(df.columns)


def _move_nodes(
    graph: DataFrame,
    sweeps: Iterable[Column],
    chance: float,
    least_gain: float,
    small: bool,
) -> tuple[DataFrame, float]:
    """Run local moving from singleton communities and return the best assignment and its gain.

    Each sweep applies the best moves that satisfy its filter. It also scores the assignment it
    started from, as modularity times total edge weight, up to a constant.
    """
    nodes = checkpoint(
        graph.groupBy(F.col("src").alias("id"))
        .agg(F.sum("weight").alias("degree"))
        .withColumn("community", F.col("id"))
    )
    # A zero-weight self-loop keeps a node's current community a candidate even with no edge to it.
    self_loops = nodes.selectExpr("id AS src", "id AS dst", "0 AS weight")
    is_current = F.col("community") == F.col("own.community")
    others_volume = F.col("volume") - F.when(is_current, F.col("degree")).otherwise(0)
    gain = F.col("weight") - chance * F.col("degree") * others_volume
    best_move = F.max_by("community", F.struct(gain, is_current, "community")).alias(
        "community"
    )
    score = agg.sum_if(is_current, gain).alias("rating")

    edges = union_by_name(graph.filter("src <> dst"), self_loops)
    # A node's edge count is an upper bound on its number of neighboring communities.
    join_current = prepare_lookup_join(edges.selectExpr("src AS id"), ["id"], small)

    history = []
    with repeated_lookup(edges, ["dst"], small) as join_edges:
        for is_allowed in sweeps:
            candidates = join_current(
                *_get_neighbor_and_own_communities(nodes, join_edges, small)
            ).filter(is_current | is_allowed)
            moved = materialize(
                candidates.groupBy("id", "degree").agg(best_move, score)
            )
            history.append((moved.agg(F.sum("rating")).first()[0] or 0, nodes))
            if len(history) > 1 and history[-1][0] - history[-2][0] < least_gain:
                break
            nodes = moved.drop("rating")
    best_score, nodes = max(history, key=lambda entry: entry[0])
    return nodes.select("id", "community"), best_score - history[0][0]


def _get_neighbor_and_own_communities(
    nodes: DataFrame, join_edges: Callable[[DataFrame], DataFrame], small: bool
) -> tuple[DataFrame, DataFrame]:
    """Return each node's edge weight per neighboring community, and its current one as ``own``."""
    volumes = nodes.groupBy("community").agg(F.sum("degree").alias("volume"))
    nodes_with_volume = prepare_lookup_join(nodes, ["community"], small)(nodes, volumes)
    neighboring = (
        join_edges(nodes_with_volume.selectExpr("id AS dst", "community", "volume"))
        .groupBy(F.col("src").alias("id"), "community", "volume")
        .agg(*agg.sum_columns("weight"))
    )
    current = nodes_with_volume.select(
        "id", "degree", F.struct("volume", "community").alias("own")
    )
    return neighboring, current
