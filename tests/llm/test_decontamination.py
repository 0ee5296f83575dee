"""Tests for benchmark decontamination, checked against brute-force alignment of every window."""

import random
from collections import Counter

import numpy as np
import pytest

from postpulse.llm import qgram_index
from postpulse.llm.characters import TextNormalizer, code_points
from postpulse.llm.decontamination import drop_contaminated, flag_contamination
from postpulse.llm.qgram_index import MatchRule, QGramIndex
from tests.llm.corpus import (
    TextGenerator,
    assert_extra_columns_preserved,
    documents,
    make_edge_case_documents,
)
from tests.support import make_df

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"

TEXT_GENERATOR = TextGenerator(4)
QUESTION = TEXT_GENERATOR.prose(20)
ESSAY = TEXT_GENERATOR.prose(150, "sz")
SHORT = "What is seven times eighteen?"
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (2, QUESTION),
    (3, ESSAY),
    (None, SHORT),
]
BENCHMARK_ITEMS += [(5, None), (6, ""), (7, "Yes.")]
CONTAMINATED_DOCS = {
    0: (f"😀 Read: {QUESTION}! Then answer.", [1, 2]),
    1: (QUESTION.upper().replace(" ", ",\n"), [1, 2]),
    2: (
        "".join("x" if i % 13 == 0 else char for i, char in enumerate(QUESTION)),
        [1, 2],
    ),
    3: (f"{TEXT_GENERATOR.prose(30_000)} {ESSAY[300:380]}", [3]),
    4: (f"{SHORT} {ESSAY}", [None, 3]),
}
CLEAN_DOCS = [
    (10, "Yes."),
    (11, QUESTION[:40]),
    (12, TEXT_GENERATOR.prose(500, "sz")),
    *make_edge_case_documents(20),
]
ROWS = [
    *((doc_id, text) for doc_id, (text, _) in CONTAMINATED_DOCS.items()),
    (1, CONTAMINATED_DOCS[1][0]),
    *CLEAN_DOCS,
]


def min_edit_distance(window, text):
    costs = np.zeros(len(text) + 1, int)
    offsets = np.arange(len(text) + 1)
    for code_point in window:
        costs = np.append(
            costs[0] + 1, np.minimum(costs[1:] + 1, costs[:-1] + (text != code_point))
        )
        costs = np.minimum.accumulate(costs - offsets) + offsets
    return costs.min()


@pytest.mark.parametrize("hits_per_step", [2**20, 50])
@pytest.mark.parametrize("rule", [MatchRule(), MatchRule(30, 7, 20, 3, 10)])
def test_qgram_search_matches_brute_force(monkeypatch, rule, hits_per_step):
    monkeypatch.setattr(qgram_index, "_HITS_PER_STEP", hits_per_step)
    rng, match_count = random.Random(0), 0

    def random_text(size):
        return "".join(rng.choices("abcd", k=size))

    def mutate(text, rate):
        return "".join(
            random_text(rng.randrange(3)) if rng.random() < rate else char
            for char in text
        )

    passages = [random_text(size) for size in (5, 24, 41, 64, 65, 150)] + ["ab" * 40]
    index = QGramIndex([*map(code_points, passages)], rule)
    for _ in range(40):
        quotes = (mutate(rng.choice(passages), rng.uniform(0, 0.25)) for _ in range(2))
        text = code_points(
            random_text(rng.choice([0, 33])).join(quotes)
            + random_text(rng.choice([0, 70]))
        )
        expected = []
        for passage_id, passage in enumerate(map(code_points, passages)):
            windows = [
                passage[start : start + rule.window]
                for start in rule.starts(len(passage))
            ]
            costs = [
                (min_edit_distance(window, text), rule.edits(len(window)))
                for window in windows
            ]
            if match_costs := [cost for cost, max_edits in costs if cost <= max_edits]:
                expected.append((passage_id, len(match_costs), min(match_costs)))
        assert [match[:3] for match in index.search(text)] == expected
        match_count += len(expected)
    assert match_count > 20


def test_normalization_preserves_words_in_any_script():
    assert (
        TextNormalizer().text("\n İstanbul—ÉTÉ 42; हिन्दी!")
        == " istanbul été 42 हिन्दी "
    )


@pytest.mark.parametrize("block_chars", [2**20, 900])
def test_flag_contamination_reports_matches_and_offsets(spark, block_chars):
    docs = documents(spark, ROWS)
    benchmark = make_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    rows = flag_contamination(docs, benchmark, block_chars=block_chars).collect()
    assert len(rows) == len(ROWS)
    for row in rows:
        _, item_ids = CONTAMINATED_DOCS.get(row.doc_id, (None, []))
        assert [match.item_id for match in row.matches] == item_ids
        assert row.contaminated == bool(item_ids)
    [(text, match)] = [(row.text, row.matches[0]) for row in rows if row.doc_id == 0]
    assert (text[match.start : match.end], match.coverage, match.edits) == (
        QUESTION,
        1.0,
        0,
    )
    assert_extra_columns_preserved(rows)


@pytest.mark.usefixtures("as_if_huge")
def test_drop_contaminated_keeps_only_clean_documents(spark):
    docs = documents(spark, ROWS)
    clean_docs = drop_contaminated(
        docs, make_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    )
    assert clean_docs.columns == docs.columns
    assert Counter(row[:2] for row in clean_docs.collect()) == Counter(
        row[:2] for row in CLEAN_DOCS
    )


def test_handles_empty_benchmark_or_corpus(spark):
    result = drop_contaminated(
        documents(spark, ROWS), make_df(spark, BENCHMARK_SCHEMA, [])
    )
    assert result.count() == len(ROWS)
    assert (
        flag_contamination(
            documents(spark, []), make_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
