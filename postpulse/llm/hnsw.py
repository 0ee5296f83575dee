"""A hierarchical navigable small-world (HNSW) index over one shard of unit vectors.

See Malkov and Yashunin, "Efficient and Robust Approximate Nearest Neighbor Search Using
Hierarchical Navigable Small World Graphs" (2018). Queries and insertions are batched so that all
arithmetic is vectorized.
"""

import numpy as np

NO_NODE = -1

_MAX_BATCH_SIZE = 512
_PRUNE_BATCH_SIZE = 1024


class SmallWorld:
    """An HNSW graph. ``layers[l]`` holds adjacency lists for a prefix of nodes that shrinks with l.

    A large cluster of near duplicates would saturate the beam and stall the search. A vector close
    to an existing node is therefore assigned to it in ``leaders`` instead of linked into the graph.
    """

    def __init__(
        self, vectors: np.ndarray, layers: list[np.ndarray], leaders: np.ndarray
    ):
        self.vectors = vectors.astype(np.float32)
        self.layers = layers
        self.leaders = leaders

    @classmethod
    def build(
        cls, vectors: np.ndarray, degree: int, beam: int, close: float
    ) -> "SmallWorld":
        """Build the index. Vectors must be in random order, since order determines their layers.

        ``close`` is the minimum cosine similarity for assigning a vector to a leader node.
        """
        sizes = [len(vectors)]
        while sizes[-1] > degree:
            sizes.append(sizes[-1] // degree)
        max_degrees = [2 * degree] + [degree] * (len(sizes) - 1)
        layers = [
            np.full(shape, NO_NODE, np.int32) for shape in zip(sizes, max_degrees)
        ]
        graph = cls(vectors, layers, np.arange(len(vectors), dtype=np.int32))
        num_inserted = 0
        while num_inserted < len(vectors):
            batch_size = min(
                max(num_inserted, degree), _MAX_BATCH_SIZE, len(vectors) - num_inserted
            )
            graph._insert(
                np.arange(num_inserted, num_inserted + batch_size), degree, beam, close
            )
            num_inserted += batch_size
        return graph

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's approximate nearest neighbors and cosine similarities, best first."""
        results = []
        for start in range(0, len(queries), _MAX_BATCH_SIZE):
            batch = queries[start : start + _MAX_BATCH_SIZE].astype(np.float32)
            nodes = np.zeros((len(batch), 1), np.int32)
            for layer in self.layers[:0:-1]:
                nodes, _ = self._walk(layer, batch, nodes, 1)
            results.append(self._walk(self.layers[0], batch, nodes, beam))
        return tuple(np.concatenate(arrays) for arrays in zip(*results))

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        cosines = (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        return np.where(nodes == NO_NODE, -np.inf, cosines)

    def _walk(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run beam search on a layer, expanding each query's best open node until none remain."""
        nodes = np.full((len(queries), beam), NO_NODE, np.int32)
        nodes[:, :1] = entry_points[:, :1]
        cosines = self._cosines(queries, nodes)
        is_open = nodes != NO_NODE
        # The extra last column is a sentinel slot indexed by NO_NODE (-1).
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, -1] = visited[np.arange(len(queries)), nodes[:, 0]] = True
        while len(active := np.flatnonzero(is_open.any(axis=1))):
            best = is_open[active].argmax(axis=1)
            is_open[active, best] = False
            neighbors = layer[nodes[active, best]]
            neighbors[visited[active[:, None], neighbors]] = NO_NODE
            visited[active[:, None], neighbors] = True
            cosines[active], nodes[active], is_open[active] = _select_top_k(
                beam,
                np.hstack([cosines[active], self._cosines(queries[active], neighbors)]),
                np.hstack([nodes[active], neighbors]),
                np.hstack([is_open[active], neighbors != NO_NODE]),
            )
        return nodes, cosines

    def _insert(self, batch: np.ndarray, degree: int, beam: int, close: float) -> None:
        """Insert a batch, comparing its nodes pairwise because they are not yet in the graph."""
        queries = self.vectors[batch]
        nodes = np.zeros((len(batch), 1), np.int32)
        layer_results = []
        for layer in self.layers[::-1]:
            nodes, cosines = self._walk(
                layer, queries, nodes, beam if batch[0] < len(layer) else 1
            )
            layer_results.insert(
                0, (np.where(nodes < batch[0], cosines, -np.inf), nodes)
            )
        batch_cosines = queries @ queries.T
        np.fill_diagonal(batch_cosines, -np.inf)

        is_leader = layer_results[0][0][:, 0] < close
        self.leaders[batch[~is_leader]] = nodes[~is_leader, 0]
        for i in np.flatnonzero(is_leader & (batch_cosines >= close).any(axis=1)):
            if len(
                earlier_leaders := np.flatnonzero(
                    is_leader[:i] & (batch_cosines[i, :i] >= close)
                )
            ):
                is_leader[i], self.leaders[batch[i]] = False, batch[earlier_leaders[0]]

        for layer, (cosines, nodes) in zip(self.layers, layer_results):
            rows = np.flatnonzero(is_leader & (batch < len(layer)))
            if len(new_nodes := batch[rows]):
                cosines = np.hstack([cosines[rows], batch_cosines[np.ix_(rows, rows)]])
                nodes = np.hstack(
                    [nodes[rows], np.tile(new_nodes, (len(new_nodes), 1))]
                )
                neighbors = self._diverse(*_select_top_k(beam, cosines, nodes), degree)
                layer[new_nodes, : neighbors.shape[1]] = neighbors
                self._link_back(layer, new_nodes, neighbors)

    def _diverse(
        self, cosines: np.ndarray, nodes: np.ndarray, max_degree: int
    ) -> np.ndarray:
        """Select diverse neighbors from candidates sorted by descending similarity.

        A candidate is skipped if it is closer to an already selected one than to the base node.
        """
        vectors = self.vectors.take(nodes, axis=0)
        dominates = vectors @ vectors.transpose(0, 2, 1) > cosines[:, None, :]
        selected = np.isfinite(cosines)
        for i in range(nodes.shape[1] - 1):
            selected[:, i + 1 :] &= ~(selected[:, i, None] & dominates[:, i, i + 1 :])
        return _select_top_k(
            max_degree, selected.astype(np.int8), np.where(selected, nodes, NO_NODE)
        )[1]

    def _link_back(
        self, layer: np.ndarray, new_nodes: np.ndarray, neighbors: np.ndarray
    ) -> None:
        """Add reverse edges and prune the neighbors of nodes that exceed the maximum degree."""
        max_degree = layer.shape[1]
        sources = np.repeat(new_nodes, neighbors.shape[1])
        targets = neighbors.ravel()
        is_missing = (targets != NO_NODE) & (layer[targets] != sources[:, None]).all(
            axis=1
        )
        sources = sources[is_missing]
        targets = targets[is_missing]
        edge_cosines = np.einsum(
            "ij,ij->i", self.vectors[sources], self.vectors[targets]
        )
        order = np.lexsort((-edge_cosines, targets))
        unique_targets, offsets, rows = np.unique(
            targets[order], return_index=True, return_inverse=True
        )
        ranks = np.arange(len(order)) - offsets[rows]
        incoming = np.full(
            (len(unique_targets), ranks.max(initial=0) + 1), NO_NODE, np.int32
        )
        incoming[rows, ranks] = sources[order]

        merged = np.sort(np.hstack([layer[unique_targets], incoming[:, :max_degree]]))[
            :, ::-1
        ]
        layer[unique_targets] = merged[:, :max_degree]
        rows_to_prune = np.flatnonzero(merged[:, max_degree] != NO_NODE)
        for start in range(0, len(rows_to_prune), _PRUNE_BATCH_SIZE):
            rows = rows_to_prune[start : start + _PRUNE_BATCH_SIZE]
            cosines = self._cosines(self.vectors[unique_targets[rows]], merged[rows])
            ranked = _select_top_k(2 * max_degree, cosines, merged[rows])
            layer[unique_targets[rows]] = self._diverse(*ranked, max_degree)


def _select_top_k(k: int, scores: np.ndarray, *arrays: np.ndarray) -> list[np.ndarray]:
    """Return each row's top ``k`` scores, descending, and the matching entries of ``arrays``."""
    order = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    order += np.arange(len(scores))[:, None] * scores.shape[1]
    return [array.take(order) for array in (scores, *arrays)]
