"""Tests for near-duplicate document detection against a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from postpulse.llm.near_dedup import MinMaxHasher, NearDuplicateDetector
from tests.llm.corpus import (
    TextGenerator,
    assert_extra_columns_preserved,
    documents,
    find_connected_components,
    make_edge_case_documents,
)
from tests.support import assert_rows

WIDTH = 4


def make_synthetic_texts():
    generator = TextGenerator(1)
    original = generator.prose(120)
    template = generator.prose(60)
    words = generator.words(103)
    chain = [generator.prose(150)]
    for _ in range(12):
        chain.append(generator.reworded(chain[-1], 3))
    return [
        *(generator.reworded(original, n_edits) for n_edits in 6 * [0, 1, 2, 3, 4, 6]),
        *(
            f"{template} {generator.prose(suffix_length)}"
            for suffix_length in range(2, 40)
        ),
        *chain,
        *(" ".join(words[:length]) for length in (103, 83)),
        *(generator.prose(50) for _ in range(20)),
        *[
            "Two Words",
            " two\twORDS\n",
            "two",
            "École ouverte",
            "école ouverte",
            "two\xa0words",
        ],
        *["again " * 9, "again " * 4, "again " * 3, "", ""],
    ]


ROWS = [
    (doc_id, text, None, None) for doc_id, text in enumerate(make_synthetic_texts())
]
ROWS += [*make_edge_case_documents(1_000), (None, "two words", None, None)]


def shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + WIDTH]) for i in range(max(len(words) - WIDTH + 1, 1))
    } - {()}


def brute_force_groups():
    shingle_sets = [shingles(row[1]) for row in ROWS]
    edges = [
        (left, right)
        for (left, a), (right, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= 80 * len(a | b)
    ]
    return [
        [ROWS[i] for i in group]
        for group in find_connected_components(range(len(ROWS)), edges)
    ]


def least_id(rows):
    return min((row[0] for row in rows if row[0] is not None), default=None)


def test_components_match_brute_force(spark):
    expected = [
        (row[0], len(shingles(row[1])), least_id(group), row[0] == least_id(group))
        for group in brute_force_groups()
        for row in group
    ]
    assert_rows(
        NearDuplicateDetector(WIDTH).components(documents(spark, ROWS)), expected
    )


def test_keeps_one_intact_row_per_duplicate_group(spark):
    rows = NearDuplicateDetector(WIDTH).drop(documents(spark, ROWS)).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        map(least_id, brute_force_groups())
    )
    assert {row[:4] for row in rows} <= set(ROWS)
    assert_extra_columns_preserved(rows)


def test_empty_input_returns_no_rows(spark):
    assert NearDuplicateDetector().components(documents(spark, [])).collect() == []


def test_min_and_max_hashes_are_unbiased_jaccard_estimators():
    hasher = MinMaxHasher(1, bands=800, band_rows=5, seed=0)
    words = [f"w{n}" for n in range(5_000)]
    left, right = (
        hasher.shingles(" ".join(subset)) for subset in (words[:4_000], words[1_000:])
    )
    matches = (hasher.signature(left) == hasher.signature(right)).reshape(2, -1)
    assert np.allclose(matches.mean(axis=1), 0.6, atol=0.035)


@pytest.mark.parametrize("size", [5, 40, 400])
def test_pairs_at_threshold_share_an_lsh_band(size):
    defaults = NearDuplicateDetector()
    hasher = MinMaxHasher(1, defaults.bands, defaults.band_rows, defaults.seed)
    for trial in range(500):
        words = [f"{trial}-{i}" for i in range(size)]
        (_, full_bands), (_, prefix_bands) = hasher(" ".join(words)), hasher(
            " ".join(words[: size * 4 // 5])
        )
        assert (full_bands == prefix_bands).any()
