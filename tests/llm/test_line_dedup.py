"""Tests for fuzzy line deduplication against a brute-force pairwise comparison."""

import random
import re
import string
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from postpulse.llm.columns import fingerprint
from postpulse.llm.line_dedup import FuzzyLineDeduplicator, explode_lines
from postpulse.session import session_settings
from tests.llm.corpus import (
    TextGenerator,
    assert_extra_columns_preserved,
    documents,
    find_connected_components,
    make_edge_case_documents,
)
from tests.support import physical_plan, texts


def make_synthetic_rows():
    generator = TextGenerator(5)
    footer = generator.prose(12)
    passage = generator.prose(60)
    lines = [
        *15
        * [
            footer,
            f"  {footer.upper()}\r",
            "Ok.",
            "",
            "東京の天気は明日も晴れるでしょう 😀",
        ],
        *(generator.reworded(passage, n_edits) for n_edits in 5 * [1, 2, 3, 20]),
        *(generator.prose(generator.random.randint(1, 30)) for _ in range(100)),
    ]
    generator.random.shuffle(lines)
    rows = [(doc_id, "\n".join(lines[doc_id::40])) for doc_id in range(40)]
    return [
        *rows,
        (50, f"{footer}\n{footer}"),
        (None, f"{footer}\nmine"),
        *make_edge_case_documents(100),
    ]


def shingles(line):
    line = line.strip(" \t\x0b\x0c\r").lower()
    return {line[i : i + 8] for i in range(max(len(line) - 7, 1))} - {""}


def brute_force_removals(rows):
    shingle_sets = {
        (doc_id is None, doc_id, text, line_index): shingles(line)
        for doc_id, text, *_ in rows
        for line_index, line in enumerate((text or "").split("\n"))
    }
    edges = [
        (left, right)
        for (left, a), (right, b) in combinations(shingle_sets.items(), 2)
        if a and 100 * (overlap := len(a & b)) >= 80 * (len(a) + len(b) - overlap)
    ]
    return {
        key[1:]
        for group in find_connected_components(shingle_sets, edges)
        for key in sorted(group)[1:]
    }


def test_keeps_only_first_line_of_each_duplicate_group(spark):
    rows = make_synthetic_rows()
    duplicates = brute_force_removals(rows)
    docs = documents(spark, rows).withColumns(
        {"before": F.col("text"), "n_lines": F.lit("old")}
    )
    actual = FuzzyLineDeduplicator().drop(docs).collect()
    assert len(actual) == len(rows) and len(duplicates) > 70
    for row in actual:
        lines = [] if row.before is None else row.before.split("\n")
        removed = [
            i for i in range(len(lines)) if (row.doc_id, row.before, i) in duplicates
        ]
        expected_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        assert row.removed_lines == removed
        assert (row.n_lines, row.n_removed) == (len(lines), len(removed))
        assert row.text == (None if row.before is None else expected_text)
    assert_extra_columns_preserved(actual)


def test_empty_input_returns_no_rows(spark):
    assert FuzzyLineDeduplicator().drop(documents(spark, [])).collect() == []


def test_document_is_hashed_once_not_per_line(spark):
    plan = physical_plan(
        explode_lines(documents(spark, make_synthetic_rows()).repartition(2)).select(
            "place"
        )
    )
    per_line_plan, _ = plan.split("Generate")
    assert "xxhash64" not in per_line_plan


def test_signatures_use_one_shuffle_and_find_pairs_at_threshold(spark):
    rng = random.Random(0)
    sizes = 300 * [10, 50, 200]
    lines = ["".join(rng.choices(string.ascii_lowercase, k=size + 7)) for size in sizes]
    pairs = [(line, line[: -size // 5]) for line, size in zip(lines, sizes)]
    lines_df = texts(spark, sum(pairs, ())).select("text", fingerprint("text"))
    signatures_df = FuzzyLineDeduplicator().signed(lines_df)
    bands = dict(
        signatures_df.join(lines_df, "fingerprint").select("text", "bands").collect()
    )
    n_matched = sum(
        bool({*bands[line]} & {*bands[prefix]} - {None}) for line, prefix in pairs
    )
    assert n_matched >= 0.99 * len(pairs)
    assert physical_plan(signatures_df).count("Exchange") == 1
    assert "Python" not in physical_plan(signatures_df)


def test_shingle_is_compared_only_with_its_bin_minimum(spark):
    lines_df = texts(spark, ["a line to sign"]).select("text", fingerprint("text"))
    with session_settings(spark, {"spark.sql.debug.maxToStringFields": 100}):
        plan = physical_plan(FuzzyLineDeduplicator().signed(lines_df))
    bins = re.findall(r"partial_min\(code#\w+\) FILTER \(WHERE .*? = (\d)\)", plan)
    assert sorted(map(int, bins)) == [*range(8)]
    assert plan.count("partial_min") == 8


@pytest.mark.parametrize(("parts", "band_rows"), [(8, 4), (3, 1), (2, 3), (1, 8)])
def test_bands_combine_minimum_hash_for_each_xor_mask(spark, parts, band_rows):
    rng = random.Random(3)
    deduplicator = FuzzyLineDeduplicator(bands=2 * parts, band_rows=band_rows)
    lines = [
        "".join(rng.choices("abcé東😀", k=size))
        for size in (1, 8, 9, 20, 60, 150, 2_000)
    ]
    lines_df = texts(spark, lines).select("text", fingerprint("text"))

    def build_band_expr(bin_index, band_index):
        bin_hashes = (
            f"filter(codes, code -> (code & {2**63 - 1}) % {parts} = {bin_index})"
        )
        masks = [
            2**63 * i // band_rows - 2**63 for i in range(band_index, 2 * band_rows, 2)
        ]
        minima = (
            f"array_min(transform({bin_hashes}, code -> code ^ {mask}L))"
            for mask in masks
        )
        return F.expr(
            f"IF(size({bin_hashes}) > 0, xxhash64({band_index}, {', '.join(minima)}), NULL)"
        )

    bands = F.array(
        *(
            build_band_expr(bin_index, band_index)
            for bin_index in range(parts)
            for band_index in range(2)
        )
    )
    expected_df = lines_df.withColumn(
        "codes", deduplicator.shingles(F.col("text"))
    ).select("fingerprint", bands)
    assert dict(deduplicator.signed(lines_df).drop("copies").collect()) == dict(
        expected_df.collect()
    )


@pytest.mark.parametrize(
    ("merging", "tasks"),
    [
        ({"enabled": False}, 4),
        (
            {"initialPartitionNum": 6, "minPartitionNum": 1_000, "minPartitionSize": 1},
            6,
        ),
    ],
)
def test_signatures_are_computed_in_small_partitions(spark, merging, tasks):
    observation = Observation()

    class ObservedDeduplicator(FuzzyLineDeduplicator):
        def signed(self, lines):
            signatures_df = (
                super().signed(lines).withColumn("portion", F.spark_partition_id())
            )
            return signatures_df.observe(
                observation, F.collect_list("portion").alias("portions")
            ).drop("portion")

    rng = random.Random(1)
    lines = ["".join(rng.choices(string.ascii_lowercase, k=30)) for _ in range(1_200)]
    docs = documents(spark, [(1, "\n".join(lines)), (2, lines[0].upper())])
    settings = {
        f"spark.sql.adaptive.coalescePartitions.{key}": merging[key] for key in merging
    }
    with session_settings(spark, settings):
        original_conf = spark.conf.getAll
        removed = dict(
            ObservedDeduplicator()
            .drop(docs)
            .select("doc_id", "removed_lines")
            .collect()
        )
        assert spark.conf.getAll == original_conf
    partition_sizes = Counter(observation.get["portions"])
    assert removed == {1: [], 2: [0]}
    assert partition_sizes.total() == len(lines) + 1
    assert max(partition_sizes.values()) < len(lines) / tasks / 2
