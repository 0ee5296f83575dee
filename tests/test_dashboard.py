"""Tests for reading the scored table and building dashboard reports from it."""

import math
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from postpulse import schemas
from postpulse.operators.dedupe import deduplicate_with_counts, deduplicate_deliveries
from postpulse.operators.frames import union_by_name
from postpulse.plans.dashboard import export_newest_first
from postpulse.reports import dashboard
from postpulse.sources.scored import (
    prepare_for_analysis,
    read_recent,
    read_scored,
    write_scored,
)
from tests.support import assert_rows, at, make_df, collect_rows, collect_column


def make_archive_df(spark, rows):
    return prepare_for_analysis(make_df(spark, schemas.ARCHIVED_POST, rows))


@pytest.mark.parametrize("folder", [".", "missing"])
def test_empty_or_missing_table_returns_zero_metrics(spark, tmp_path, folder):
    posts = read_scored(spark, str(tmp_path / folder))
    assert collect_rows(dashboard.compute_recent_metrics(posts)) == [
        (0, 0.0, 0.0, 0, 0, 0, "N/A", 0.0, 0.0)
    ]
    assert collect_rows(dashboard.feed(posts)) == []


def test_corrupt_file_raises_error(spark, tmp_path):
    # Simulate a corrupt Parquet file.
    (tmp_path / "part-0.parquet").write_bytes(b"this is no Parquet file")
    with pytest.raises((PySparkException, Py4JJavaError), match="part-0.parquet"):
        read_scored(spark, str(tmp_path)).collect()


def test_files_with_different_schemas_are_aligned_by_column_name(spark, tmp_path):
    path = str(tmp_path)
    write_scored(make_df(spark, "polarity DOUBLE, text STRING", [(0.5, "old")]), path)
    write_scored(
        make_df(spark, "text STRING, sentiment STRING", [("new", "Negative")]), path
    )
    posts = read_scored(spark, path).select("text", "polarity", "sentiment")
    assert_rows(posts, [("old", 0.5, "Positive"), ("new", None, "Negative")])


def test_float_columns_are_widened_to_double(spark, tmp_path):
    write_scored(
        make_df(spark, "timestamp FLOAT, polarity FLOAT", [(128.0, 0.5)]), str(tmp_path)
    )
    recent_df = read_recent(spark, str(tmp_path), 1).select("timestamp", "polarity")
    assert collect_rows(recent_df) == [(128.0, 0.5)]


@pytest.mark.parametrize(
    "at_least, ids", [(1, "a"), (2, "abc"), (4, "abcd"), (5, "abcde")]
)
def test_read_recent_returns_latest_rows_including_ties(spark, tmp_path, at_least, ids):
    timestamps = {"a": 9.0, "b": 5.0, "c": 5.0, "d": 1.0, "e": None}
    write_scored(
        make_df(spark, "id STRING, timestamp DOUBLE", timestamps.items()), str(tmp_path)
    )
    assert sorted(
        collect_column(read_recent(spark, str(tmp_path), at_least), "id")
    ) == list(ids)


def test_dashboard_prunes_old_date_partitions(spark, tmp_path):
    timestamps = [at(days=day).timestamp() for day in range(9)] + [
        1e18,
        -1.0,
        None,
        math.nan,
    ]
    write_scored(make_df(spark, "timestamp DOUBLE", zip(timestamps)), str(tmp_path))
    assert read_recent(spark, str(tmp_path), 12).count() == len(timestamps)
    for file in tmp_path.glob("ingest_date=2025-03-0[3-7]/*.parquet"):
        # Corrupt the old partitions so that scanning them would fail.
        file.write_bytes(b"this is no Parquet file")
    latest_df = dashboard.StoredDashboard(spark, str(tmp_path)).newest(3)
    assert collect_column(latest_df, "timestamp") == [
        1e18,
        timestamps[8],
        timestamps[7],
    ]


@pytest.mark.usefixtures("as_if_huge")
def test_export_is_sorted_within_and_across_files(spark, odd_dir, tmp_path):
    row_count = export_newest_first(spark, odd_dir, f"{tmp_path}/export").count()
    files = sorted(tmp_path.rglob("*.parquet"))
    positions = [
        position
        for file in files
        for position in pq.read_table(file)["position"].to_pylist()
    ]
    assert len(files) > 1
    assert positions == list(range(1, row_count + 1))


def test_union_keeps_duplicates_and_fills_missing_columns(spark):
    left_df = make_df(spark, "a INT, b INT", [(1, 2)] * 2)
    right_df = make_df(spark, "b INT", [(3,)])
    assert_rows(union_by_name(left_df, right_df), [(1, 2), (1, 2), (None, 3)])


def test_recent_metrics_default_to_latest_1000_posts(spark):
    posts = make_archive_df(
        spark, [{"timestamp": float(n), "polarity": n and 0.5} for n in range(1_001)]
    )
    recent_df = dashboard.compute_recent_metrics(posts)
    overall_df = dashboard.compute_recent_metrics(posts, None)
    assert collect_rows(recent_df.select("total_posts", "neutral")) == [(1_000, 0)]
    assert collect_rows(overall_df.select("total_posts", "neutral")) == [(1_001, 1)]


@pytest.mark.parametrize(
    "polarities, dominant",
    [
        ([1.0, 0.0, -1.0], "Negative"),
        ([1.0, math.nan], "Neutral"),
        ([1.0, 1.0, -1.0], "Positive"),
    ],
)
def test_dominant_sentiment_tie_resolves_to_more_negative_label(
    spark, polarities, dominant
):
    posts = make_archive_df(spark, [{"polarity": polarity} for polarity in polarities])
    assert collect_column(dashboard.metrics(posts), "dominant_sentiment") == [dominant]


@pytest.mark.parametrize("limit", [2, 4, 9])
def test_latest_orders_by_ingest_time_then_string_id(spark, limit):
    newest_first = [("1", 7.0), ("9", 5.0), ("10", 5.0), ("8", math.nan), ("7", None)]
    posts = make_archive_df(
        spark,
        [
            {"id": id_, "timestamp": timestamp}
            for id_, timestamp in sorted(newest_first)
        ],
    )
    expected = [
        (position, id_) for position, (id_, _) in enumerate(newest_first, start=1)
    ]
    assert (
        collect_rows(dashboard.latest(posts, limit).select("position", "id"))
        == expected[:limit]
    )


def test_feed_shows_raw_created_at(spark):
    rows = [
        {"timestamp": 2.0, "polarity": -0.125},
        {"timestamp": 1.0, "created_at": "None"},
    ]
    feed_df = dashboard.feed(make_archive_df(spark, rows)).select(
        "polarity_shown", "timestamp"
    )
    assert collect_rows(feed_df) == [(-0.13, None), (None, "None")]


def test_feed_uses_current_time_when_created_at_column_is_missing(spark):
    [displayed_time] = collect_column(
        dashboard.feed(make_archive_df(spark, [{}]).drop("created_at")), "timestamp"
    )
    assert (
        abs(
            datetime.fromisoformat(displayed_time).timestamp()
            - datetime.now().timestamp()
        )
        < 60
    )


def test_deduplication_keeps_earliest_row_per_id(spark):
    rows = [
        {"id": "1", "text": "undated"},
        {"id": "1", "text": "later", "timestamp": 2.0, "lang": "en"},
        {"id": "1", "timestamp": 1.0},
        {"id": "1", "text": "first", "timestamp": 1.0},
        *[{"text": "anonymous"}] * 2,
    ]
    expected = [("first", None, 4), ("anonymous", None, 1), ("anonymous", None, 1)]
    posts = make_archive_df(spark, rows)
    assert_rows(
        deduplicate_with_counts(posts).select("text", "lang", "deliveries"), expected
    )
    assert_rows(
        deduplicate_deliveries(posts).select("text", "lang"),
        [row[:2] for row in expected],
    )
