"""Test the graph algorithms against exact reference solutions."""

import random
from collections import defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from postpulse.operators.communities import detect_communities
from postpulse.operators.graphs import connected_components, page_rank, shortest_paths
from postpulse.plans import authors
from postpulse.plans.shared_sql import ACCOUNT_NAMES, extract_prefixed_words
from postpulse.session import BROADCAST_BYTES, ROWS_PER_JOIN_TASK, session_settings
from tests.support import (
    assert_rows,
    at,
    broadcast_rows,
    make_df,
    collect_rows,
    sql_rows,
    write_tables,
)

EDGE_SCHEMA = "src LONG, dst LONG"


def assert_exact_ranks(ranks, nodes, edges, damping=0.85):
    node_index = {node: index for index, node in enumerate(nodes)}
    adjacency = np.zeros((len(nodes), len(nodes)))
    for src, dst in edges:
        adjacency[node_index[dst], node_index[src]] = 1
    in_degrees = adjacency.sum(axis=1)
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - damping * adjacency / adjacency.sum(axis=0)
    expected = np.linalg.solve(
        coefficients, np.full(len(nodes), (1 - damping) / len(nodes))
    )

    rows = sorted(collect_rows(ranks), key=lambda row: node_index[row[0]])
    assert [row[:2] for row in rows] == list(zip(nodes, in_degrees))
    assert [row[2] for row in rows] == pytest.approx(expected, rel=0.01)


@pytest.mark.usefixtures("as_if_huge")
def test_page_rank_converges_with_hub_cycle_and_isolated_nodes(spark):
    edges = [
        *((src, 0) for src in range(3, 60)),
        *((3, n) for n in range(4, 40)),
        (0, 1),
        (1, 0),
    ]
    ranks = page_rank(spark.range(70), make_df(spark, EDGE_SCHEMA, edges), damping=0.5)
    assert_exact_ranks(ranks, range(70), edges, damping=0.5)


def test_page_rank_skips_broadcast_when_iterations_would_exceed_limit(spark):
    edges = [(node, node // 3) for node in range(1, 200)]
    with session_settings(spark, {BROADCAST_BYTES.key: 10_000}), broadcast_rows(
        spark
    ) as sizes:
        ranks = page_rank(
            spark.range(200), make_df(spark, EDGE_SCHEMA, edges), damping=0.3
        )
    assert sum(sizes) == 0
    assert_exact_ranks(ranks, range(200), edges, damping=0.3)


def test_influence_rank_matches_page_rank_of_mention_graph(spark, odd_dir):
    mentions_sql = f"SELECT author_id, unnest({extract_prefixed_words('@')}) AS name FROM search_results"
    edges_sql = f"""
        SELECT DISTINCT author_id, account_id
        FROM ({mentions_sql}) JOIN {ACCOUNT_NAMES} USING (name) SEMI JOIN accounts USING (author_id)
        WHERE author_id <> account_id"""
    nodes = [node for (node,) in sql_rows("SELECT author_id FROM accounts", odd_dir)]
    ranks = authors.mention_influence_rank(spark, odd_dir)
    assert_exact_ranks(ranks, nodes, sql_rows(edges_sql, odd_dir))


def test_long_shuffled_chain_forms_one_connected_component(spark):
    chain = random.Random(5).sample(range(40), 40)
    edges = make_df(
        spark, EDGE_SCHEMA, [*pairwise(chain), (100, 101), (101, 100), (200, 200)]
    )
    assert_rows(
        connected_components(edges), [*((node, 0) for node in range(1, 40)), (101, 100)]
    )


def test_finds_shortest_paths_at_any_depth(spark):
    edges = [*pairwise(range(11)), (0, 20), (20, 2), (10, 0), (30, 0)]
    paths = shortest_paths(make_df(spark, EDGE_SCHEMA, edges), spark.range(1))
    assert_rows(
        paths, [(0, 0, None), (20, 1, 0), *((n, n, n - 1) for n in range(1, 11))]
    )


def test_community_detection_separates_cliques_that_share_a_hub(spark):
    cliques = [range(start, start + 8) for start in range(0, 48, 8)]
    pairs = [pair for clique in cliques for pair in combinations(clique, 2)]
    pairs += [(node, 99) for node in range(48)]
    edges = make_df(
        spark, f"{EDGE_SCHEMA}, weight LONG", [(*pair, 1) for pair in pairs]
    )
    members = defaultdict(set)
    for node, community in collect_rows(detect_communities(edges).filter("id <> 99")):
        members[community].add(node)
    assert sorted(members.values(), key=min) == [set(clique) for clique in cliques]


def test_community_detection_gives_same_result_without_per_iteration_broadcast(spark):
    pairs = [
        pair for start in (0, 4) for pair in combinations(range(start, start + 4), 2)
    ]
    pairs += [(node, 99) for node in range(8)]
    edges = make_df(
        spark, f"{EDGE_SCHEMA}, weight LONG", [(*pair, 1) for pair in pairs]
    )
    limits = {BROADCAST_BYTES.key: 1_000, ROWS_PER_JOIN_TASK.key: 7}
    with session_settings(spark, limits), broadcast_rows(spark) as sizes:
        communities = detect_communities(edges, tolerance=0.3)
    # Only the hub's key is broadcast, so that its edges can be split across tasks.
    assert max(sizes) == 1
    assert_rows(communities, collect_rows(detect_communities(edges, tolerance=0.3)))


def test_author_communities_report_size_and_sentiment(spark, tmp_path):
    mentions = [(a, b, "good") for a, b in combinations((1, 2, 3, 4), 2)]
    mentions += [
        (a, b, "bad") for a, b in (*combinations((5, 6, 7, 8), 2), (8, 1), (8, 8))
    ]
    data_dir = write_tables(
        tmp_path,
        search_results=[
            {
                "post_id": n,
                "author_id": a,
                "text": f"{word} @User{b}",
                "fetched_at": at(),
            }
            for n, (a, b, word) in enumerate(
                [*mentions, (None, 1, "bad"), (77, 1, "bad")]
            )
        ],
        accounts=[(n, f"user{n}", 0) for n in range(1, 10)],
        lexicon=[("good", 0.5, 0.5, 1.0), ("bad", -0.5, 0.5, 1.0)],
    )
    assert_rows(
        authors.author_communities(spark, data_dir),
        [(n, 1, 4, 1.0, 6, 6, 0, 0, 0.5, "Positive") for n in (1, 2, 3, 4)]
        + [(n, 5, 4, 6 / 7, 8, 0, 0, 8, -0.5, "Negative") for n in (5, 6, 7, 8)],
    )
