"""Tests that grouping within LSH buckets misses no similar pair, even with unselective buckets."""

import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from postpulse.llm.similar_sets import (
    JaccardSimilarity,
    _build_set_sketches,
    _generate_candidate_pairs,
    find_duplicate_groups,
)
from tests.llm.corpus import find_connected_components
from tests.support import make_df


@pytest.mark.usefixtures("as_if_huge")
def test_single_bucket_groups_match_brute_force(spark):
    rng = random.Random(2)
    cluster_specs = [
        (range(40), 37, 60),
        *((range(start, start + 30), 25, 12) for start in (20, 100, 200)),
    ]
    sets = [
        set(rng.sample(pool, size))
        for pool, size, count in cluster_specs
        for _ in range(count)
    ]
    sets += [
        {*range(20), *range(start, start + 3 + start % 7)}
        for start in range(1_000, 1_300, 10)
    ]
    sets += [set(range(500, 510)), set(range(500, 508)), set(range(503, 510))]
    sets_df = make_df(
        spark, "fingerprint INT, text ARRAY<INT>", enumerate(map(list, sets))
    )
    signatures_df = sets_df.select(
        "fingerprint", F.array(F.lit(7)).alias("bands"), F.lit(1).alias("copies")
    )

    actual = defaultdict(set)
    similarity = JaccardSimilarity(F.array_distinct, 80)
    for set_id, group in find_duplicate_groups(
        signatures_df, sets_df, similarity, tile_side=16
    ).collect():
        actual[group].add(set_id)
    edges = [
        (left, right)
        for (left, a), (right, b) in combinations(enumerate(sets), 2)
        if 100 * len(a & b) >= 80 * len(a | b)
    ]
    expected = [
        group
        for group in find_connected_components(range(len(sets)), edges)
        if len(group) > 1
    ]
    assert len(expected) > 4
    assert sorted(actual.values(), key=min) == sorted(expected, key=min)


def test_shingle_lists_with_duplicates_are_compared_as_sets(spark):
    shingle_lists = [
        [*range(8), 0, 0, 0],
        [*range(3, 10), *10 * [9]],
        [20, 21],
        [*range(10)],
    ]
    shingles_df = make_df(
        spark, "fingerprint INT, text ARRAY<INT>", enumerate(shingle_lists)
    )
    signatures_df = shingles_df.select(
        "fingerprint", F.array(F.lit(7)).alias("bands"), F.lit(1).alias("copies")
    )
    similarity = JaccardSimilarity(F.array_distinct, 80, with_repeats=lambda text: text)
    groups = dict(
        find_duplicate_groups(signatures_df, shingles_df, similarity).collect()
    )
    assert groups.keys() == {0, 3} and groups[0] == groups[3]


def test_sets_with_saturated_bitmaps_are_pruned_by_size(spark):
    sizes = [0, 7_999, 8_000, 10_000, 20_000]
    similarity = JaccardSimilarity(F.array_distinct, 80, False)
    sets_df = make_df(
        spark, "id INT, text ARRAY<INT>", [(size, [*range(size)]) for size in sizes]
    )
    sketches_df = _build_set_sketches(sets_df, similarity)
    assert dict(sketches_df.select("id", "size").collect()) == {
        size: size for size in sizes[1:]
    }
    members_df = sketches_df.withColumns({"bucket": F.lit(7), "component": F.col("id")})
    pairs = _generate_candidate_pairs(members_df, similarity, tile_side=16).collect()
    assert sorted(pairs) == [(7_999, 8_000), (8_000, 10_000)]


def test_zero_similarity_threshold_raises():
    with pytest.raises(ValueError, match="percentage"):
        JaccardSimilarity(F.array_distinct, 0)
