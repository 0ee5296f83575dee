"""Near-duplicate detection for embeddings, using one HNSW index per shard."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.expressions import null_to_zero
from postpulse.llm.columns import fingerprint
from postpulse.llm.hnsw import SmallWorld
from postpulse.llm.tables import save
from postpulse.operators.graphs import connected_components
from postpulse.operators.joins import lookup_join
from postpulse.sources.versions import get_schema_ddl

# Maximum angle between a vector and its leader node, as a multiple of the threshold angle.
_CELL = 2
_ROUNDING_SLACK = 1e-4
_QUERIES_PER_STEP = 512
_LINKS_SCHEMA = "id BIGINT, links BIGINT, root BIGINT, beam INT, audited_recall DOUBLE"


@dataclass(frozen=True)
class GraphSearch:
    """Build and search per-shard HNSW indexes for pairs with cosine similarity >= ``threshold``.

    Before a shard is queried, its recall is audited against brute force using ``audit_size``
    sampled queries and as many synthetic probes at the threshold. The beam width doubles until
    ``recall`` is reached; if even ``widest_beam`` falls short, the search uses an exact scan.
    """

    threshold: float = 0.98
    degree: int = 16
    beam: int = 32
    widest_beam: int = 256
    recall: float = 0.99
    audit_size: int = 256
    seed: int = 0

    def build(self, shard: pa.Table) -> pa.Table:
        """Add each vector's per-layer ``neighbors`` and ``leader`` as indices in ``draw`` order."""
        shard = shard.sort_by([("draw", "ascending"), ("id", "ascending")])
        graph = SmallWorld.build(
            _to_unit_vectors(shard), self.degree, self.beam, self.within(_CELL)
        )
        adjacency = [
            [layer[i] for layer in graph.layers if i < len(layer)]
            for i in range(len(shard))
        ]
        neighbors = pa.array(adjacency, pa.list_(pa.list_(pa.int32())))
        return shard.append_column("neighbors", neighbors).append_column(
            "leader", [graph.leaders]
        )

    def within(self, multiplier: float) -> float:
        """Return the cosine of ``multiplier`` times the threshold angle, minus rounding slack."""
        return (
            math.cos(min(multiplier * math.acos(self.threshold), math.pi))
            - _ROUNDING_SLACK
        )

    def link(self, shard_pair: pa.Table) -> pa.Table:
        """Query the ``low`` shard's index with the ``high`` shard's vectors and aggregate the links.

        Each vector gets a link count and the ``root`` of its local connected component, so the
        output never has more rows than the input.
        """
        shard_pair = shard_pair.sort_by([("draw", "ascending"), ("id", "ascending")])
        index_table = shard_pair.filter(
            pc.equal(shard_pair["shard"], shard_pair["low"])
        )
        query_table = shard_pair.filter(
            pc.equal(shard_pair["shard"], shard_pair["high"])
        )
        vectors = _to_unit_vectors(index_table)
        adjacency = index_table["neighbors"].combine_chunks()
        layer_counts = pc.list_value_length(adjacency).to_numpy()
        layers = [
            _to_matrix(pc.list_element(adjacency.filter(layer_counts > i), i))
            for i in range(layer_counts[0])
        ]
        graph = SmallWorld(vectors, layers, index_table["leader"].to_numpy())
        shard = _Shard(vectors, graph, self)
        queries = _to_unit_vectors(query_table)
        beam, recall = self._audit(shard, queries)
        is_linked = shard.links(queries, beam)

        if len(index_table) == len(shard_pair):
            rows = np.arange(len(shard_pair))
            columns = np.arange(len(shard_pair))
            nodes = shard_pair
            active = np.flatnonzero(
                np.count_nonzero(is_linked, axis=1) > is_linked.diagonal()
            )
            is_linked[:, active] |= is_linked[active].T
            np.fill_diagonal(is_linked, False)
        else:
            rows = np.arange(len(query_table))
            columns = len(query_table) + np.arange(len(index_table))
            nodes = pa.concat_tables([query_table, index_table])
        ids = nodes["id"].to_numpy()
        copies = nodes["copies"].to_numpy()
        link_counts, roots = _summarize_links(is_linked, rows, columns, copies)
        metrics = {
            "beam": np.full(len(ids), beam, np.int32),
            "audited_recall": [recall] * len(ids),
        }
        return pa.table(
            {"id": ids, "links": link_counts, "root": ids[roots], **metrics}
        )

    def _audit(self, shard: "_Shard", queries: np.ndarray) -> tuple[int, float]:
        """Return the smallest passing beam width and its mean recall over queries with matches."""
        rng = np.random.default_rng(self.seed)
        anchors = rng.choice(shard.vectors, self.audit_size)
        tangents = rng.normal(size=anchors.shape)
        tangents -= anchors * np.sum(tangents * anchors, axis=1, keepdims=True)
        tangents /= np.maximum(
            np.linalg.norm(tangents, axis=1, keepdims=True), np.finfo(float).tiny
        )
        cosine = min(self.threshold + _ROUNDING_SLACK, 1.0)
        probes = cosine * anchors + np.sqrt(1 - cosine**2) * tangents
        audit_queries = np.vstack([probes, rng.choice(queries, self.audit_size)])

        expected = shard.links(audit_queries, self.widest_beam + 1).sum(axis=1)
        audit_queries = audit_queries[expected > 0]
        expected = expected[expected > 0]
        beam = self.beam
        while len(audit_queries):
            recall = float(
                np.mean(shard.links(audit_queries, beam).sum(axis=1) / expected)
            )
            if recall >= self.recall or beam > self.widest_beam:
                return beam, recall
            beam *= 2
        return beam, 1.0


def find_embedding_components(
    embeddings: DataFrame, search: GraphSearch = GraphSearch(), shard_size: int = 8192
) -> DataFrame:
    """Group rows with ``vec_id``, ``embedding`` and ``label`` into near-duplicate components.

    Vectors with the same label and dimension are linked if their cosine similarity, verified in
    double precision, is at least ``search.threshold``. Returns each row's ``vec_id``, ``n_links``,
    ``component_id`` (the minimum id in its component), ``kept`` flag, and the minimum
    ``audited_recall`` and maximum ``beam`` across the searches that included it.

    Exact duplicates are merged first. Each label is then hash-partitioned into shards of about
    ``shard_size`` so that large labels or clusters do not cause skew. Links are symmetric, so each
    pair of shards is searched once. The cost per label is proportional to shards times rows.

    Vectors that are null, empty, zero or unlabeled, or that contain a null or non-finite value,
    get no links and null audit metrics. Duplicate rows are linked to each other, and a null id is
    never the ``component_id`` of a component with a non-null id. Other columns are ignored, and
    empty input yields an empty result.
    """
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(
        vector, lambda value: F.isnotnull(value) & (F.abs(value) < float("inf"))
    )
    is_valid = (
        F.isnotnull("label") & is_finite & F.exists(vector, lambda value: value != 0)
    )
    space = F.struct("label", F.size(vector).alias("length")).alias("space")
    dedup_key = F.when(is_valid, fingerprint(F.struct(space, vector))).alias(
        "fingerprint"
    )
    keyed_df = embeddings.select("vec_id", dedup_key, space, vector.alias("vector"))

    nodes_df = save(
        keyed_df.filter(F.isnotnull("fingerprint"))
        .groupBy("fingerprint", "space")
        .agg(
            F.first("vector").alias("vector"),
            F.min("vec_id").alias("first"),
            F.count("*").alias("copies"),
        )
        .withColumn("id", F.monotonically_increasing_id())
    )
    links_df = save(_search_all_shards(nodes_df, search, shard_size))
    metrics_df = links_df.groupBy("id").agg(
        F.sum("links").alias("links"),
        F.min("audited_recall").alias("audited_recall"),
        F.max("beam").alias("beam"),
    )
    components_df = connected_components(
        links_df.selectExpr("id AS src", "root AS dst")
    )
    clustered_df = (
        nodes_df.drop("vector", "space")
        .join(metrics_df, "id")
        .join(components_df, "id", "left")
    )
    clustered_df = save(
        clustered_df.withColumn("component", F.coalesce("component", "id"))
    )
    min_ids_df = save(
        clustered_df.groupBy("component").agg(F.min("first").alias("least"))
    )
    lookup_df = lookup_join(clustered_df, min_ids_df, ["component"])

    component_id = F.coalesce("least", "vec_id")
    return lookup_join(
        keyed_df.select("vec_id", "fingerprint"), lookup_df, ["fingerprint"], "left"
    ).select(
        "vec_id",
        null_to_zero(F.col("links") + F.col("copies") - 1).alias("n_links"),
        component_id.alias("component_id"),
        F.equal_null("vec_id", component_id).alias("kept"),
        "audited_recall",
        "beam",
    )


def _search_all_shards(
    nodes_df: DataFrame, search: GraphSearch, shard_size: int
) -> DataFrame:
    shard_counts_df = save(
        nodes_df.groupBy("space").agg(F.ceil(F.count("*") / shard_size).alias("shards"))
    )
    row_hash = F.xxhash64(F.lit(search.seed), "fingerprint").alias("draw")
    sharded_df = lookup_join(nodes_df, shard_counts_df, ["space"]).select(
        "space",
        "shards",
        F.pmod(row_hash, "shards").alias("shard"),
        row_hash,
        "id",
        "copies",
        "vector",
    )
    schema = f"{get_schema_ddl(sharded_df)}, neighbors ARRAY<ARRAY<INT>>, leader INT"
    graphs_df = sharded_df.groupBy("space", "shard").applyInArrow(
        lambda shard: search.build(shard), schema
    )
    return (
        save(graphs_df)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
        .withColumns(
            {"low": F.least("shard", "other"), "high": F.greatest("shard", "other")}
        )
        .groupBy("space", "low", "high")
        .applyInArrow(lambda shard_pair: search.link(shard_pair), _LINKS_SCHEMA)
    )


@dataclass(frozen=True)
class _Shard:
    """A shard index for range queries, which may return far more results than the beam width.

    By the triangle inequality, the leader of a matching vector is within a known angle of the
    query. All vectors assigned to such leaders are candidates and are verified exactly.
    """

    vectors: np.ndarray
    graph: SmallWorld
    search: GraphSearch

    def links(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return a boolean query-by-vector matrix of the links found."""
        is_linked = np.zeros((len(queries), len(self.vectors)), bool)
        for start in range(0, len(queries), _QUERIES_PER_STEP):
            rows, columns = self._candidates(
                queries[start : start + _QUERIES_PER_STEP], beam
            )
            cosines = queries[start + rows] @ self.vectors[columns].T
            is_linked[np.ix_(start + rows, columns)] = cosines >= self.search.threshold
        return is_linked

    def _candidates(
        self, queries: np.ndarray, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        if beam > self.search.widest_beam:
            return np.arange(len(queries)), np.arange(len(self.vectors))
        nodes, cosines = self.graph.search(queries, beam)
        in_range = cosines >= self.search.within(_CELL + 1) - 2 * _ROUNDING_SLACK
        is_candidate = np.isin(self.graph.leaders, nodes[in_range])
        return np.flatnonzero(in_range.any(axis=1)), np.flatnonzero(is_candidate)


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


def _to_unit_vectors(table: pa.Table) -> np.ndarray:
    vectors = _to_matrix(table["vector"])
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _summarize_links(
    is_linked: np.ndarray,
    row_nodes: np.ndarray,
    column_nodes: np.ndarray,
    copies: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's link count, weighted by ``copies``, and its component root.

    ``row_nodes`` and ``column_nodes`` map the rows and columns of ``is_linked`` to node indices.
    """
    link_counts = np.zeros(len(copies), np.int64)
    roots = np.arange(len(copies))
    for i in np.flatnonzero(is_linked.any(axis=1)):
        node = row_nodes[i]
        neighbors = column_nodes[is_linked[i]]
        neighbors = neighbors[neighbors > node]
        link_counts[node] += copies[neighbors].sum()
        link_counts[neighbors] += copies[node]
        roots_to_merge = np.unique(np.append(roots[neighbors], roots[node]))
        if len(roots_to_merge) > 1:
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge[0]
    return link_counts, roots
