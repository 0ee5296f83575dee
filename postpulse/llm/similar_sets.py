"""Near-duplicate grouping from MinHash bands, without enumerating all pairs in a bucket.

Two texts are connected by an edge if they share a band and their shingle sets meet the similarity
threshold. Only the connected components are needed, so most pairs are never compared:

1. Compare each bucket member only with the bucket's pivot, its most representative member. This
   connects a near-duplicate cluster of any size with about one comparison per member.
2. In buckets that still contain several components, prune texts with too many shingles that no
   other text has. This removes false candidates caused by a shared template or passage.
3. Compare the remaining texts across components only, in tiles, after filtering with a similarity
   bound that has no false negatives.

The result is identical to verifying every pair in every bucket.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.expressions import ColumnOrName, null_to_zero
from postpulse.llm.tables import save
from postpulse.operators.frames import union_by_name, compute_once
from postpulse.operators.graphs import connected_components
from postpulse.operators.joins import lookup_join

_TILE_SIZE = 512
_PARITY_COLUMNS = [f"parity_{i}" for i in range(16)]


@dataclass(frozen=True)
class JaccardSimilarity:
    """Treats texts as similar if the Jaccard similarity of their shingles is at least ``percent``.

    ``shingles`` maps a text column to an array of distinct shingles. If ``has_rare_shingles`` is
    false, as for short character n-grams that occur throughout a corpus, shingles unique to one
    text are not counted for pruning. ``with_repeats`` is an optional, cheaper function that
    returns the same shingles but may include duplicates.
    """

    shingles: Callable[[Column], Column]
    percent: int
    has_rare_shingles: bool = True
    with_repeats: Callable[[Column], Column] | None = None

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("the similarity is a percentage above 0")

    def allows(self, total_size: Column, diff_size: Column) -> Column:
        """Check if two sets are similar, given their total size and symmetric difference size."""
        return (100 + self.percent) * diff_size <= (100 - self.percent) * total_size


def find_duplicate_groups(
    signatures: DataFrame,
    texts: DataFrame,
    similarity: JaccardSimilarity,
    tile_side: int = _TILE_SIZE,
) -> DataFrame:
    """Return a ``group`` ID for each ``fingerprint`` that has exact or near duplicates.

    ``signatures`` has one row per ``fingerprint``, with its ``bands`` and number of ``copies``.
    ``texts`` contains the ``text`` of each fingerprint at least once.
    """
    nodes = assign_node_ids(signatures)
    members = find_shared_buckets(nodes)
    candidates = save(
        nodes.select("id", "fingerprint").join(members, "id", "left_semi")
    )
    texts = lookup_join(texts, candidates, ["fingerprint"])
    return find_verified_groups(nodes, members, texts, similarity, tile_side)


def assign_node_ids(signatures: DataFrame) -> DataFrame:
    """Add a unique node ``id`` to each signature row."""
    # Materialize the IDs so that a task retry cannot reassign them.
    return save(signatures.withColumn("id", F.monotonically_increasing_id()))


def find_verified_groups(
    nodes: DataFrame,
    members: DataFrame,
    texts: DataFrame,
    similarity: JaccardSimilarity,
    tile_side: int = _TILE_SIZE,
) -> DataFrame:
    """Group the nodes from ``assign_node_ids`` as described in ``find_duplicate_groups``.

    ``texts`` contains the ``text`` for each bucket member's ``id``.
    """
    texts = save(texts.select("id", "text").dropDuplicates(["id"]))
    non_pivots = members.filter("id <> pivot")
    pivot_pairs = non_pivots.selectExpr("pivot AS src", "id AS dst")
    components = connected_components(_verify_pairs(pivot_pairs, texts, similarity))
    unresolved = save(_filter_mixed_buckets(non_pivots, components))
    if not unresolved.isEmpty():
        sketches = save(
            _build_set_sketches(texts.join(unresolved, "id", "left_semi"), similarity)
        )
        pairs = _generate_candidate_pairs(
            unresolved.join(sketches, "id"), similarity, tile_side
        )
        edges = union_by_name(
            components.toDF("src", "dst"), _verify_pairs(pairs, texts, similarity)
        )
        components = connected_components(edges)

    roots = components.selectExpr("component AS id", "component").distinct()
    grouped = nodes.join(union_by_name(components, roots), "id", "left")
    duplicates = grouped.filter("copies > 1 OR component IS NOT NULL")
    return save(
        duplicates.select("fingerprint", F.coalesce("component", "id").alias("group"))
    )


def find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return each ``id`` in a ``bucket`` with at least two members, and the bucket's ``pivot``.

    The pivot is the member whose shared buckets have the largest total size, which makes it the
    best approximation of the original text in a near-duplicate cluster.
    """
    entries = nodes.select("id", F.explode("bands").alias("bucket")).dropna()
    shared_buckets = save(entries.groupBy("bucket").count().filter("count > 1"))
    total_bucket_size = F.sum("count").over(Window.partitionBy("id")).alias("company")
    members = save(
        lookup_join(entries, shared_buckets, ["bucket"]).select(
            "bucket", "id", total_bucket_size
        )
    )
    pivot = F.max_by("id", F.struct("company", "id")).alias("pivot")
    return lookup_join(
        members.drop("company"), save(members.groupBy("bucket").agg(pivot)), ["bucket"]
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Filter pairs by exact similarity. Joins are salted because either endpoint may be a hot key."""
    candidates = save(pairs.distinct())
    endpoints = ("src", "dst")
    for endpoint in endpoints:
        candidates = lookup_join(
            candidates,
            texts.toDF(endpoint, f"{endpoint}_text"),
            [endpoint],
            small=False,
        )
    shingle_fn = similarity.with_repeats or similarity.shingles
    # As plain columns, the arrays are compared by generated code, which avoids boxing their values.
    shingle_cols = {
        f"{endpoint}_shingles": shingle_fn(F.col(f"{endpoint}_text"))
        for endpoint in endpoints
    }
    candidates = candidates.withColumns(shingle_cols).withColumn(
        "either", F.size(F.array_union(*shingle_cols)).cast("long")
    )

    def meets_threshold(left: ColumnOrName, right: ColumnOrName) -> Column:
        intersection_size = F.size(left).cast("long") + F.size(right) - F.col("either")
        return 100 * intersection_size >= similarity.percent * F.col("either")

    is_similar = meets_threshold(*shingle_cols)
    if similarity.with_repeats:
        # Duplicate shingles can only inflate the overlap, so only passing pairs need a recheck.
        is_similar &= meets_threshold(*map(F.array_distinct, shingle_cols))
    return (
        compute_once(candidates, "is_similar", is_similar)
        .filter("is_similar")
        .select("src", "dst")
    )


def _filter_mixed_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components, each with its ``component``."""
    component = F.coalesce("component", "id").alias("component")
    labelled = lookup_join(members, components, ["id"], "left").select(
        "bucket", "id", component
    )
    is_mixed = (F.min("component") < F.max("component")).alias("is_mixed")
    mixed_buckets = (
        labelled.groupBy("bucket").agg(is_mixed).filter("is_mixed").select("bucket")
    )
    return lookup_join(labelled, save(mixed_buckets), ["bucket"])


def _build_set_sketches(texts: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Build a sketch of each text that shares enough shingles to possibly match another.

    A sketch holds the set's ``size``, the number of shingles unique to the text (``own``), and a
    bitmap in which each remaining shingle flips one bit. The Hamming distance between two bitmaps
    is a lower bound on the size of their sets' symmetric difference (Sandes et al., "Bitmap
    Filter", Information Systems, 2020).
    """
    # Explode a plain column so that Spark uses generated code. The outer explode stops Spark from
    # computing each set a second time to check whether it is empty.
    shingle_sets = texts.select(
        "id", similarity.shingles(F.col("text")).alias("shingles")
    )
    exploded = shingle_sets.select(
        "id", F.posexplode_outer("shingles").alias("no", "shingle")
    )
    shingles = exploded.dropna(subset="no").select(
        "id", F.xxhash64("shingle").alias("shingle")
    )
    shingle_counts = shingles.groupBy("shingle").agg(
        F.min("id").alias("id"), F.count("*").alias("own")
    )
    word_index = F.shiftrightunsigned("shingle", 6) % len(_PARITY_COLUMNS)
    bit_mask = F.expr("shiftleft(1L, int(shingle & 63))")
    parities = [
        null_to_zero(F.expr(f"bit_xor(bit) FILTER (WHERE word = {i})")).alias(name)
        for i, name in enumerate(_PARITY_COLUMNS)
    ]
    # Shingles unique to one text are included twice, so their bits cancel out under XOR.
    entries = union_by_name(
        shingles,
        shingle_counts.filter("own = 1").filter(F.lit(similarity.has_rare_shingles)),
    )
    sketches = (
        entries.withColumns({"word": word_index, "bit": bit_mask})
        .groupBy("id")
        .agg(
            F.count_if(F.isnull("own")).alias("size"),
            F.count("own").alias("own"),
            *parities,
        )
    )
    size, unique_count = F.col("size"), F.col("own")
    return sketches.filter(100 * (size - unique_count) >= similarity.percent * size)


def _generate_candidate_pairs(
    members: DataFrame, similarity: JaccardSimilarity, tile_side: int
) -> DataFrame:
    """Return the cross-component pairs in each bucket that pass the sketch filters.

    Members outside the bucket's largest component form the rows of a comparison grid and all
    members form its columns, so the largest component is never joined with itself. The grid is
    partitioned into tiles.
    """
    count = F.col("count")
    component_sizes = members.groupBy("bucket", "component").count()
    grids = component_sizes.groupBy("bucket").agg(
        F.max_by("component", F.struct(count, "component")).alias("largest"),
        F.ceil((F.sum(count) - F.max(count)) / tile_side).alias("rows"),
        F.ceil(F.sum(count) / tile_side).alias("columns"),
    )
    grid_members = lookup_join(members, save(grids.filter("rows > 0")), ["bucket"])

    def assign_tiles(df: DataFrame, hash_axis: str, replicate_axis: str) -> DataFrame:
        hashed = df.withColumn(hash_axis, F.pmod(F.xxhash64("id"), hash_axis))
        return hashed.withColumn(
            replicate_axis, F.explode(F.sequence(F.lit(0), F.col(replicate_axis) - 1))
        )

    left = assign_tiles(
        grid_members.filter("component <> largest"), "rows", "columns"
    ).alias("a")
    right = assign_tiles(grid_members, "columns", "rows").alias("b")
    total_size = F.expr("a.size + b.size")
    hamming_distances = (
        F.expr(f"bit_count(a.{name} ^ b.{name})") for name in _PARITY_COLUMNS
    )
    return (
        left.join(right, ["bucket", "rows", "columns"])
        .filter("a.component < b.component OR b.component = b.largest")
        .filter(similarity.allows(total_size, F.expr("abs(a.size - b.size)")))
        .filter(
            similarity.allows(
                total_size, sum(hamming_distances, F.expr("a.own + b.own"))
            )
        )
        .select(
            F.least("a.id", "b.id").alias("src"),
            F.greatest("a.id", "b.id").alias("dst"),
        )
    )
