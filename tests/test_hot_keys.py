"""Test that joins and ordering operators stay correct and balanced under key skew."""

import math
import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from postpulse.operators import joins, ordering
from postpulse.operators.frames import explode_pairs
from postpulse.operators.quantiles import exact_percentiles
from postpulse.session import BROADCAST_BYTES, ROWS_PER_JOIN_TASK, session_settings
from tests.support import (
    assert_rows,
    make_df,
    collect_rows,
    partition_sizes,
    physical_plan,
    texts,
    collect_column,
)

pytestmark = pytest.mark.usefixtures("as_if_huge")

NUM_ROWS = 2_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where 70% of the rows have key 0 and 10% have a null key."""
    key_expr = "CASE WHEN id % 10 < 7 THEN 0 WHEN id % 10 < 9 THEN id % 100 END AS key"
    return spark.range(NUM_ROWS, numPartitions=32).selectExpr(key_expr, "id")


@pytest.fixture
def names(spark):
    return spark.range(50).selectExpr("id AS key", "concat('name ', id) AS name")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(skewed, names, how):
    assert_rows(
        joins.lookup_join(skewed, names, ["key"], how),
        collect_rows(skewed.join(names, "key", how)),
    )


def test_salted_lookup_splits_hot_key_across_partitions(skewed, names):
    assert max(partition_sizes(skewed.join(names, "key", "left"))) >= 0.7 * NUM_ROWS
    assert (
        max(partition_sizes(joins.lookup_join(skewed, names, ["key"], "left")))
        < 0.5 * NUM_ROWS
    )


def test_salted_lookup_splits_hot_key_from_single_input_partition(skewed, names):
    partitioned = skewed.repartition(4, "key")
    assert (
        max(partition_sizes(joins.lookup_join(partitioned, names, ["key"], "left")))
        < 0.5 * NUM_ROWS
    )


def test_salted_lookup_splits_many_hot_keys(spark):
    num_keys = 12_000
    df = spark.range(num_keys * 21).selectExpr(f"int(id % {num_keys}) AS key", "id")
    lookup = spark.range(num_keys).selectExpr("id AS key")
    with session_settings(spark, {ROWS_PER_JOIN_TASK.key: 2}):
        joined = joins.lookup_join(df, lookup, ["key"]).withColumn(
            "task", F.spark_partition_id()
        )
    key_stats = joined.groupBy("key").agg(
        F.count("*").alias("rows"), F.count_distinct("task")
    )
    rows = collect_rows(key_stats)
    assert [count for _, count, _ in rows] == [21] * num_keys
    assert sum(num_tasks > 1 for _, _, num_tasks in rows) > 0.99 * num_keys


def test_lookup_table_is_broadcast_only_within_size_limit(spark, skewed, names):
    size = joins.estimate_table_bytes(names)
    for limit, is_shuffled in ((size, False), (size - 1, True)):
        with session_settings(spark, {BROADCAST_BYTES.key: limit}):
            plan = physical_plan(joins.lookup_join(skewed, names, ["key"]))
        assert ("SortMergeJoin" in plan) == is_shuffled


def test_size_estimate_accounts_for_long_strings(spark):
    assert joins.estimate_table_bytes(texts(spark, ["é" * 5_000, None])) > 10_000


def test_repeated_lookup_is_reusable_across_tables(skewed, names):
    with joins.repeated_lookup(skewed, ["key"], small=False) as join:
        for lookup in (names, names.filter("key > 0")):
            assert_rows(join(lookup), collect_rows(skewed.join(lookup, "key")))


def test_tiled_join_splits_key_skewed_on_both_sides(skewed):
    left = skewed.filter("id % 7 = 0")
    right = skewed.filter("id % 11 = 0").withColumnRenamed("id", "other")
    joined = joins.tiled_join(left, right, ["key"])
    expected = collect_rows(left.join(right, "key"))
    assert_rows(joined, expected)
    assert max(partition_sizes(joined)) < 0.5 * len(expected)


def test_explode_pairs_distributes_long_array_across_partitions(spark):
    df = make_df(
        spark, "id INT, tags ARRAY<INT>", [(1, [*range(2_000)]), (2, [3, 4]), (3, [5])]
    )
    pairs = explode_pairs(df, "tags", key="id")
    sizes = partition_sizes(pairs)
    assert sum(sizes) == pairs.distinct().filter("a < b").count() == 1_999_000 + 1
    assert max(sizes) < 0.5 * sum(sizes)


def test_two_stage_top_n_matches_full_sort(skewed):
    order = ordering.descending(["key", "id"])
    expected = collect_rows(skewed.orderBy(*order))[:50]
    assert collect_rows(ordering.top_n_two_stage(skewed, order, 50)) == expected


def test_number_rows_distributes_duplicates_across_partitions(skewed):
    numbered = ordering.number_rows(skewed.select("key"), ordering.descending(["key"]))
    keys = sorted(
        collect_column(skewed, "key"), key=lambda key: math.inf if key is None else -key
    )
    assert collect_rows(numbered) == list(enumerate(keys, start=1))
    assert max(partition_sizes(numbered)) < 0.5 * NUM_ROWS


def test_range_partitioning_splits_hot_key_and_follows_sort_order(skewed):
    partitioned = ordering.partition_by_range(skewed.dropna(), ["key", "id"])
    range_ids = [range_id for _, _, range_id in sorted(collect_rows(partitioned))]
    assert range_ids == sorted(range_ids)
    assert max(map(range_ids.count, set(range_ids))) < 0.5 * NUM_ROWS


def test_running_aggregates_carry_across_chunks(spark):
    values = random.Random(3).choices([None, *range(-9, 10)], k=200)
    rows = [(key, i - 100, value) for key in "ab" for i, value in enumerate(values)]
    totals = ordering.with_preceding_aggregates(
        make_df(spark, "key STRING, place INT, value INT", rows),
        keys=["key"],
        order=["place"],
        chunk=F.floor(F.col("place") / 7),
        sums={"sum": "value"},
        maxima={"max": "value"},
    )
    sums = list(accumulate((value or 0 for value in values), initial=0))
    prefixes = [
        [value for value in values[:i] if value is not None] for i in range(200)
    ]
    expected = [
        (*row, sums[row[1] + 100], max(prefixes[row[1] + 100], default=None))
        for row in rows
    ]
    assert_rows(totals, expected)


def test_exact_percentiles_match_full_sort(spark):
    rng = random.Random(4)
    groups = {
        "single": [5],
        "tied": [70] * 400 + [rng.randrange(200) for _ in range(301)],
        "wide": [rng.randrange(-(10**15), 10**15) for _ in range(100)],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    percents = [1, 50, 95, 100]
    actual = exact_percentiles(
        make_df(spark, "key STRING, value LONG", rows), ["key"], percents, 16
    )
    expected = [
        (key, percent, sorted(values)[math.ceil(len(values) * percent / 100) - 1])
        for key, values in groups.items()
        for percent in percents
    ]
    assert_rows(actual, expected)
