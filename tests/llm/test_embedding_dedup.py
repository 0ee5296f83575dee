"""Tests for embedding deduplication against a brute-force cosine similarity baseline."""

import math

import numpy as np
import pytest

from postpulse.llm.embedding_dedup import GraphSearch, find_embedding_components
from postpulse.llm.hnsw import SmallWorld
from tests.llm.corpus import find_connected_components
from tests.support import assert_rows, make_df

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def make_synthetic_vectors():
    """Generate random vectors, pairs on both sides of the threshold, a dense cluster and a long arc."""
    rng = np.random.default_rng(0)
    base = rng.normal(size=(900, 24))
    perturbed = base[:200] + rng.normal(scale=0.2, size=(200, 24))
    cluster = base[300] + rng.normal(scale=0.1, size=(250, 24))
    angles = np.arange(30)[:, None] * 0.06
    arc = np.cos(angles) * base[400] + np.sin(angles) * base[402]
    return np.vstack([base, perturbed, cluster, arc, base[:10], 3 * base[:10]])


VECTORS = make_synthetic_vectors()
ROWS = [(vec_id, vector.tolist(), vec_id % 2) for vec_id, vector in enumerate(VECTORS)]


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_dedup():
    labels = np.arange(len(VECTORS)) % 2
    adjacency = (l2_normalize(VECTORS) @ l2_normalize(VECTORS).T >= 0.98) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    return sorted(
        (vec_id, int(adjacency[vec_id].sum()), min(component), vec_id == min(component))
        for component in find_connected_components(
            range(len(VECTORS)), np.argwhere(adjacency).tolist()
        )
        for vec_id in component
    )


@pytest.mark.parametrize("shard_size", [8_192, 200])
def test_links_and_components_match_brute_force(spark, shard_size):
    result_df = find_embedding_components(
        make_df(spark, SCHEMA, ROWS), GraphSearch(recall=1.0), shard_size
    )
    assert_rows(result_df.select(*RESULT_COLUMNS), brute_force_dedup())


def test_beam_widens_until_target_recall_is_met(spark):
    search = GraphSearch(degree=3, beam=2, recall=0.95)
    rows = sorted(
        find_embedding_components(make_df(spark, SCHEMA, ROWS), search).collect()
    )
    expected = brute_force_dedup()
    assert all(row.beam > 2 and row.audited_recall >= 0.95 for row in rows)
    assert all(row.n_links <= n_links for row, (_, n_links, *_) in zip(rows, expected))
    assert sum(row.n_links for row in rows) >= 0.9 * sum(
        n_links for _, n_links, *_ in expected
    )


def test_hnsw_builds_layers_and_finds_nearest_neighbors():
    vectors, queries = np.split(
        l2_normalize(np.random.default_rng(1).normal(size=(3_200, 32))), [3_000]
    )
    graph = SmallWorld.build(vectors, degree=16, beam=32, close=0.9)
    neighbors, _ = graph.search(queries, beam=64)
    true_neighbors = np.argsort(-queries @ vectors.T)[:, :10]
    assert [len(layer) for layer in graph.layers] == [3_000, 187, 11]
    assert (
        np.mean(
            [
                np.isin(exact, approx[:10])
                for exact, approx in zip(true_neighbors, neighbors)
            ]
        )
        >= 0.9
    )


def test_search_does_not_get_stuck_in_near_duplicate_cluster():
    rng = np.random.default_rng(2)
    vectors = l2_normalize(rng.normal(size=(2_000, 64)))
    cluster = l2_normalize(vectors[0] + rng.normal(scale=0.01, size=(1_000, 64)))
    graph = SmallWorld.build(
        rng.permutation(np.vstack([vectors, cluster])), 16, 32, close=0.92
    )
    _, similarities = graph.search(vectors, beam=32)
    assert np.mean(similarities[:, 0] >= 0.92) >= 0.99


@pytest.mark.usefixtures("as_if_huge")
def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(2 * invalid_vectors)]
    rows += [
        (12, [1.0, 1.0], None),
        (13, [1.0, 1.0], None),
        (14, [1.0, 1.0], 2),
        (15, [1.0], 1),
    ]
    expected = [(row[0], 0, row[0], True) for row in rows]
    rows += [(20, [1e300, 1e300], 1), (21, [1e-300, 1e-300], 1), (None, [1.0, 1.0], 1)]
    rows += 2 * [(22, [1.0, 1.0], 1)]
    expected += [(vec_id, 4, 20, vec_id == 20) for vec_id in (20, 21, None, 22, 22)]
    vectors_df = make_df(spark, SCHEMA, rows).selectExpr(
        "*", "1 AS id", "2 AS vector", "3 AS kept"
    )
    assert_rows(find_embedding_components(vectors_df).select(*RESULT_COLUMNS), expected)


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_components(make_df(spark, SCHEMA, [])).collect() == []
