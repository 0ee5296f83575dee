"""Tests for stratified sharding against an in-memory sort baseline."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from postpulse.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_documents,
)
from tests.support import physical_plan

SHARDS = 7
SOURCES = ["web"] * 12 + ["books"] * 5 + ["code", "", None]
ROWS = [(doc_id, f"text {doc_id}", None, SOURCES[doc_id % 20]) for doc_id in range(500)]


@pytest.fixture(scope="module")
def sharded(spark):
    return assign_shards(documents(spark, ROWS), SHARDS, seed=3)


def places(df):
    return {row.doc_id: (row.shard, row.slot) for row in df.collect()}


def test_assignments_match_sort_by_fractional_rank(spark, sharded):
    hash_col = F.xxhash64(F.lit(3), "doc_id", "source", F.lit(1).cast("long"))
    by_source = defaultdict(list)
    for doc_id, source, row_hash in (
        documents(spark, ROWS).select("doc_id", "source", hash_col).collect()
    ):
        by_source[source].append((row_hash, doc_id))
    ranked = sorted(
        ((rank + 0.5) / len(entries), *entry)
        for entries in by_source.values()
        for rank, entry in enumerate(sorted(entries))
    )
    expected, shard_sizes = {}, Counter()
    for position, (_, _, doc_id) in enumerate(ranked):
        shard = position * SHARDS // len(ranked)
        expected[doc_id] = (shard, shard_sizes[shard])
        shard_sizes[shard] += 1
    assert places(sharded) == expected
    assert max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    assert "Python" not in physical_plan(sharded)


def test_each_shard_matches_corpus_source_distribution(sharded):
    counts = Counter((row.shard, row.source) for row in sharded.collect())
    for source, total in Counter(row[3] for row in ROWS).items():
        assert all(
            abs(counts[shard, source] - total / SHARDS) < 2 for shard in range(SHARDS)
        )


@pytest.mark.usefixtures("as_if_huge")
def test_assignments_depend_on_seed_not_row_order_or_partitioning(spark, sharded):
    repartitioned_df = documents(spark, ROWS[::-1]).repartition(5)
    assert places(assign_shards(repartitioned_df, SHARDS, seed=3)) == places(sharded)
    assert places(assign_shards(repartitioned_df, SHARDS, seed=4)) != places(sharded)


def test_edge_case_and_duplicate_rows_get_unique_slots(spark):
    edge_cases = make_edge_case_documents(0)
    rows = assign_shards(
        documents(spark, edge_cases).withColumn("shard", F.lit("old")), 4
    ).collect()
    expected = [(0, 0), (0, 1), (0, 2), (1, 0), (1, 1), (2, 0), (2, 1), (3, 0), (3, 1)]
    assert sorted((row.shard, row.slot) for row in rows) == expected
    assert Counter(row[:4] for row in rows) == Counter(edge_cases)
    assert_extra_columns_preserved(rows)


def test_empty_input_returns_no_rows_and_zero_shards_raises(spark):
    assert assign_shards(documents(spark, []), SHARDS).collect() == []
    with pytest.raises(ValueError, match="at least one"):
        assign_shards(documents(spark, ROWS), 0)


def test_written_shards_read_back_in_slot_order(sharded, tmp_path):
    write_shards(sharded.select("doc_id", "shard", "slot"), f"{tmp_path}/shards")
    actual = {}
    for shard in range(SHARDS):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        ids = [
            doc_id
            for file in files
            for doc_id in pq.ParquetFile(file).read()["doc_id"].to_pylist()
        ]
        actual |= {doc_id: (shard, slot) for slot, doc_id in enumerate(ids)}
    assert actual == places(sharded)
