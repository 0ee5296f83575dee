"""Tests for source mixing against a sequential weighted fair queuing baseline."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from postpulse.llm.mixing import Mixture, count_words, build_cyclic_weights
from tests.llm.corpus import (
    TextGenerator,
    assert_extra_columns_preserved,
    documents,
    make_edge_case_documents,
)
from tests.support import assert_rows, make_df, texts, collect_column

WEIGHTS_SCHEMA = "source STRING, weight DOUBLE"
SOURCES = ["big"] * 13 + ["middle"] * 4 + [None] * 2 + ["tiny"]
ROWS = [
    (n, TextGenerator(n).prose(1 + n % 7), None, SOURCES[n % 20]) for n in range(280)
]

# By weight, "tiny" would get half of the 1,120 words, but it has only 56 and is capped at three
# epochs. The remaining 952 are split 1 : 3 : 1, which keeps the other sources within the cap.
SOURCE_SIZES = {"big": 728, "middle": 224, None: 112, "tiny": 56}
TARGET_SIZES = {"big": 190.4, "middle": 571.2, None: 190.4, "tiny": 168.0}


@pytest.fixture(scope="module")
def mixture(spark):
    return Mixture(
        make_df(
            spark, WEIGHTS_SCHEMA, [("big", 1), ("middle", 3), (None, 1), ("tiny", 5)]
        )
    )


@pytest.fixture(scope="module")
def plan(spark, mixture):
    return mixture.plan(documents(spark, ROWS)).collect()


def test_small_source_shortfall_is_redistributed_by_weight(plan):
    assert {row.source: row.source_size for row in plan} == SOURCE_SIZES
    assert {row.source: row.target for row in plan} == pytest.approx(TARGET_SIZES)
    for source, target in TARGET_SIZES.items():
        assert abs(sum(row.taken for row in plan if row.source == source) - target) < 7


def test_copy_counts_match_weighted_fair_queuing(spark, plan):
    key = F.struct("doc_id", "source", F.xxhash64("text"))
    shuffled_df = documents(spark, ROWS).orderBy(
        F.xxhash64(F.lit(0), key, F.lit(1).cast("long"))
    )
    plan_by_id = {row.doc_id: row for row in plan}
    cumulative_sizes = defaultdict(int)
    queue = []
    for rank, doc_id in 3 * [*enumerate(collect_column(shuffled_df, "doc_id"))]:
        row = plan_by_id[doc_id]
        cumulative_sizes[row.source] += row.size
        queue.append((cumulative_sizes[row.source] / row.target, rank, row))
    remaining_budget = sum(SOURCE_SIZES.values())
    expected_copies = Counter()
    for _, _, row in sorted(queue):
        remaining_budget -= row.size
        expected_copies[row.doc_id] += remaining_budget >= 0
    assert {row.doc_id: row.copies for row in plan} == expected_copies


@pytest.mark.usefixtures("as_if_huge")
def test_apply_replicates_rows_as_planned_regardless_of_partitioning(
    spark, mixture, plan
):
    rows = mixture.apply(documents(spark, ROWS[::-1]).repartition(3)).collect()
    expected = Counter({ROWS[row.doc_id]: row.copies for row in plan})
    assert Counter(row[:4] for row in rows) == expected
    assert_extra_columns_preserved(rows)


def test_edge_case_rows_stay_separate_and_unweighted_sources_are_excluded(spark):
    edge_cases = make_edge_case_documents(0)
    weights_df = make_df(
        spark,
        WEIGHTS_SCHEMA,
        [("web", 1), ("web", 1), ("books", None), (None, float("nan"))],
    )
    rows = (
        Mixture(weights_df, max_epochs=2).apply(documents(spark, edge_cases)).collect()
    )
    nonempty_web_rows = [row for row in edge_cases if row[1] and row[3] == "web"]
    assert Counter(row[:4] for row in rows) == Counter(2 * nonempty_web_rows)


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert Mixture(build_cyclic_weights(docs, [1])).plan(docs).collect() == []


def test_weights_cycle_by_code_point_with_null_last(spark):
    docs = make_df(spark, "source STRING", zip(["b", None, "é", "B", "b", "a10", "a2"]))
    expected = [("B", 5), ("a10", 2), ("a2", 1), ("b", 5), ("é", 2), (None, 1)]
    assert_rows(build_cyclic_weights(docs, [5, 2, 1]), expected)


def test_only_ascii_whitespace_separates_words(spark):
    samples_df = texts(spark, [None, "", " a\tb\x0b\x0cc\r\n", "a\xa0b c"])
    assert collect_column(samples_df, count_words("text")) == [0, 0, 3, 1]
