"""Tests for the corpus pipeline, running each stage on the previous stage's output."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from postpulse.llm.tables import save
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    TextGenerator,
    assert_extra_columns_preserved,
    documents,
    make_edge_case_documents,
)
from tests.support import make_arrow_table

TEXT_GENERATOR = TextGenerator(8)
QUESTION = TEXT_GENERATOR.prose(25)
CLEAN_DOCS = [(n, TEXT_GENERATOR.prose(100), "th", "abc"[n % 3]) for n in range(90)]
FOREIGN_LANGUAGE_DOC = (
    100,
    "Η γρήγορη καφέ αλεπού πηδάει πάνω από τον τεμπέλη σκύλο κάθε πρωί",
    None,
    "a",
)
DUPLICATE_DOCS = [
    (101, CLEAN_DOCS[0][1], "th", "b"),
    (102, TEXT_GENERATOR.reworded(CLEAN_DOCS[1][1], 1), "th", "c"),
]
CONTAMINATED_DOC = (103, f"{TEXT_GENERATOR.prose(50)} {QUESTION}", "th", "a")
ROWS = [
    *CLEAN_DOCS,
    FOREIGN_LANGUAGE_DOC,
    *DUPLICATE_DOCS,
    CONTAMINATED_DOC,
    *make_edge_case_documents(200),
]


def write_corpus(data_dir, docs, benchmark_items):
    pq.write_table(
        make_arrow_table(DOCUMENT_SCHEMA, docs), data_dir / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table("item_id LONG, text STRING", benchmark_items),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    data_dir = write_corpus(tmp_path_factory.mktemp("corpus"), [], [(1, QUESTION)])
    docs = documents(spark, ROWS)
    rows_by_stage = {"input": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = save(stage(spark, docs, data_dir))
        rows_by_stage[name] = docs.collect()
    return rows_by_stage


def count_doc_ids(rows):
    return Counter(row.doc_id for row in rows)


@pytest.mark.parametrize(
    "before, stage, dropped",
    [
        ("input", "language_id", [100, 200, 201, 202, None]),
        ("language_id", "near_dedup", [101, 102, 204]),
        ("near_dedup", "decontamination", [103]),
        ("mixing", "sharding", []),
    ],
)
def test_stage_drops_exactly_the_expected_documents(outputs, before, stage, dropped):
    assert count_doc_ids(outputs[before]) == count_doc_ids(outputs[stage]) + Counter(
        dropped
    )


def test_mixing_upsamples_and_downsamples_sources_by_weight(outputs):
    before = Counter(row.source for row in outputs["decontamination"])
    after = Counter(row.source for row in outputs["mixing"])
    assert after["a"] == 3 * before["a"]
    assert before["b"] < after["b"] <= 3 * before["b"]
    assert after["books"] == 0


def test_columns_are_preserved_and_shard_slots_are_contiguous(outputs):
    for name, rows in outputs.items():
        added_columns = ["shard", "slot"] if name == "sharding" else []
        assert [*rows[0].asDict()] == [*outputs["input"][0].asDict(), *added_columns]
        assert {row[:4] for row in rows} <= set(ROWS)
        assert_extra_columns_preserved(rows)
    shard_sizes = Counter(row.shard for row in outputs["sharding"])
    assignments = sorted((row.shard, row.slot) for row in outputs["sharding"])
    assert assignments == [
        (shard, slot) for shard in range(16) for slot in range(shard_sizes[shard])
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(tmp_path, [], []))
    assert result_df.columns == ["doc_id", "text", "lang", "source", "shard", "slot"]
    assert result_df.collect() == []
