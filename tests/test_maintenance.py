"""Test table maintenance under repeated, out-of-order and failed loads."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.maintenance.backfill import ScoredPostsTable
from postpulse.maintenance.compaction import CompactedArchive, CompactionError
from postpulse.maintenance.current_posts import CurrentPostsTable
from postpulse.maintenance.daily_summary import DailySummaryTable
from postpulse.maintenance.quarantine import ValidatedMessages
from postpulse.maintenance.retention import RetainedPostsTable
from postpulse.maintenance.topic_folders import ROUTE_SCHEMA, read_routes, write_routes
from postpulse.plans import estimates, ingest, subjects, upkeep
from postpulse.plans.inputs import Inputs
from postpulse.sources.files import Folder
from postpulse.sources.scored import prepare_for_analysis
from tests.support import (
    assert_rows,
    at,
    make_df,
    collect_rows,
    message,
    sql_rows,
    collect_column,
    write_tables,
)

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)


def test_reprocessing_overwrites_only_target_day(spark, lexicon, tmp_path):
    def make_messages(text):
        times = (at(), at(days=1, microseconds=-1), at(days=1))
        return make_df(
            spark, schemas.MESSAGE, [message(0, time, text=text) for time in times]
        )

    table = ScoredPostsTable(spark, str(tmp_path))
    table.backfill(make_messages("good"), lexicon)
    table.redo(make_messages("bad"), lexicon, MONDAY)
    expected = [(MONDAY, "Negative"), (MONDAY, "Negative"), (TUESDAY, "Positive")]
    assert_rows(table.read().select("ingest_date", "sentiment"), expected)


def test_compaction_preserves_rows_and_limits_rows_per_file(spark, odd_dir, tmp_path):
    source = Inputs(spark, odd_dir).table("post_archive")
    archive = CompactedArchive(spark, str(tmp_path), schemas.ARCHIVED_POST)
    for _ in range(2):
        archive.rewrite(source.repartition(20), rows_per_file=50)
    assert_rows(
        prepare_for_analysis(archive.read()), collect_rows(prepare_for_analysis(source))
    )
    assert (
        max(
            collect_column(archive.read().groupBy(F.input_file_name()).count(), "count")
        )
        == 50
    )


def test_compaction_reports_daily_statistics(spark, odd_dir):
    query = """
        SELECT make_timestamp(floor(time)::BIGINT * 1000000)::DATE, count(*), count(DISTINCT id),
               coalesce(sum(length(text)), 0), min(time), max(time), 1
        FROM (SELECT *, IF(timestamp >= 0 AND timestamp < 253402300800, timestamp, NULL) AS time
              FROM post_archive)
        GROUP BY 1"""
    assert_rows(upkeep.compact_archive(spark, odd_dir), sql_rows(query, odd_dir))


def test_compaction_rejects_output_that_differs_from_source(spark, tmp_path):
    archive = CompactedArchive(spark, str(tmp_path), "id STRING, timestamp DOUBLE")
    archive.rewrite(spark.sql("SELECT 'steady' AS id, 1D AS timestamp"))
    with pytest.raises(CompactionError):
        archive.rewrite(spark.sql("SELECT string(now()) AS id, 1D AS timestamp"))
    assert collect_column(archive.read(), "id") == ["steady"]


def test_upsert_keeps_latest_fetch_regardless_of_load_order(spark, tmp_path):
    def batch(*fetches):
        rows = [
            {"post_id": n, "text": text, "fetched_at": time}
            for n, text, time in fetches
        ]
        return make_df(spark, schemas.SEARCH_RESULT, rows)

    table = CurrentPostsTable(spark, str(tmp_path), compact_every=3)
    stale_df = batch((1, "old", at(0)), (2**60, "other post", at(0)))
    for df in (
        batch((1, None, at(9))),
        stale_df,
        batch(),
        batch((2, "new", at(5))),
        stale_df,
    ):
        table.merge(df)
    assert_rows(
        table.read().select("post_id", "text", "first_fetched_at", "last_fetched_at"),
        [
            (1, None, at(0), at(9)),
            (2, "new", at(5), at(5)),
            (2**60, "other post", at(0), at(0)),
        ],
    )


def test_daily_summary_merges_late_posts_and_ignores_retries(spark, tmp_path):
    def make_batch(stored_at, polarity):
        post = {
            "created_at": str(at()),
            "timestamp": stored_at.timestamp(),
            "polarity": polarity,
        }
        return prepare_for_analysis(make_df(spark, schemas.ARCHIVED_POST, [post]))

    summary = DailySummaryTable(spark, str(tmp_path))
    assert summary.merge(make_batch(at(5), 0.5), 0)
    assert summary.merge(make_batch(at(days=1), 1.0), 2)
    assert not summary.merge(make_batch(at(5), 0.5), 0)
    with pytest.raises(ValueError, match="higher number"):
        summary.merge(make_batch(at(6), 0.5), 1)
    assert_rows(summary.read(), [(MONDAY, "Positive", 2, 1, 0.75)])


def test_quarantine_preserves_malformed_payload(spark, tmp_path):
    valid = message(0, at(), id=7, text="hi", created_at=str(at()), timestamp=1)
    # Simulate a corrupt payload.
    malformed = message(1, at()) | {"payload": b'\xff{"id'}
    outputs = ValidatedMessages(spark, str(tmp_path))
    for _ in range(2):
        outputs.add(make_df(spark, schemas.MESSAGE, [valid, malformed]), load_number=0)
    assert_rows(outputs.accepted().select("msg_offset", "id", "text"), [(0, "7", "hi")])
    quarantined = outputs.quarantined().select("msg_offset", "verdict", "payload")
    assert_rows(quarantined, [(1, "malformed", b'\xff{"id')])


def test_read_routes_filters_by_arbitrary_topic_name(spark, tmp_path):
    topics = ["", "007", "a/b=c", "Tea", "tea", "東" * 99, "東" * 100]
    routes = [
        (n, topic, 1, 1, f"text {n}", at(n), 7, "en") for n, topic in enumerate(topics)
    ]
    path = str(tmp_path / "routes")
    write_routes(make_df(spark, ROUTE_SCHEMA, routes), path)
    for route in routes:
        assert_rows(read_routes(spark, path, route[1]), [route])


def test_topic_partition_contains_text_of_matching_posts(spark, tmp_path):
    rows = [
        (1, "tea", at(), 7, "en", None, at(1)),
        (1, "more tea", at(), 7, "en", None, at(2)),
    ]
    rows += [(2, "rain", None, None, None, None, at())]
    terms = [(5, "drinks", "tea", None), (6, "weather", "rain", None)]
    data_dir = write_tables(tmp_path / "data", search_results=rows, tracked_terms=terms)
    subjects.route_by_topic(spark, data_dir, f"{tmp_path}/routes")
    [folder] = tmp_path.rglob("folder=topic-drinks")
    assert_rows(
        spark.read.parquet(str(folder)),
        [(1, "drinks", 1, 5, "more tea", at(), 7, "en")],
    )


def test_incremental_upsert_writes_only_incoming_posts(spark, tmp_path):
    table = CurrentPostsTable(spark, str(tmp_path))
    for ids in (range(1_000), [500]):
        rows = [{"post_id": post_id, "fetched_at": at(len(ids))} for post_id in ids]
        table.merge(make_df(spark, schemas.SEARCH_RESULT, rows))
    assert (table.snapshot().count(), table.read().count()) == (1, 1_000)


def test_validation_rerun_stores_only_new_messages(spark, tmp_path):
    for num_messages in (2, 5, 5):
        messages = [message(offset, at()) for offset in range(num_messages)]
        data_dir = write_tables(tmp_path / "data", topic_messages=messages)
        result = ingest.validate_messages(spark, data_dir, f"{tmp_path}/validated")
        assert sorted(collect_column(result, "msg_offset")) == list(range(num_messages))


def test_incremental_run_adds_new_day_to_stored_sketches(spark, tmp_path):
    for day, authors in [(0, "ab"), (1, "bc"), (1, "bcd")]:
        posts = [(None, "#tea", str(at(days=day)), author) for author in authors]
        data_dir = write_tables(tmp_path / "data", post_archive=posts)
        weekly = estimates.approx_weekly_hashtag_authors(
            spark, data_dir, f"{tmp_path}/sketches"
        )
    assert_rows(weekly, [("tea", MONDAY, 2, 2, 2), ("tea", TUESDAY, 3, 3, 4)])


def test_retention_deletes_expired_posts_but_preserves_aggregates(
    spark, tmp_path, monkeypatch
):
    stored_at = [
        at(0).timestamp(),
        at(10).timestamp(),
        at(20).timestamp(),
        at(days=1).timestamp(),
    ]
    rows = [
        {
            "id": str(n),
            "created_at": str(at()),
            "timestamp": time,
            "polarity": (n + 1) / 5,
        }
        for n, time in enumerate([*stored_at, None])
    ]
    posts = prepare_for_analysis(make_df(spark, schemas.ARCHIVED_POST, rows))
    table = RetainedPostsTable(spark, str(tmp_path))
    table.fill(posts)
    for cutoff in (at(5), at(20), at(20)):
        assert table.expire(cutoff) == []
    assert_rows(table.history(), [(at(), "Positive", 3, 2, 0.6, None)])
    assert_rows(table.posts(), collect_rows(posts)[2:])
    assert set(collect_column(spark.read.parquet(str(tmp_path)), "id")) == {
        None,
        "2",
        "3",
        "4",
    }

    def raise_os_error(*_):
        raise OSError("made-up failure")

    reopened_table = RetainedPostsTable(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="made-up failure"
    ):
        patch.setattr(Folder, "move", raise_os_error)
        reopened_table.expire(at(days=9))
    assert len(reopened_table.expire(at(days=9))) == 2
    assert_rows(reopened_table.history(), [(at(), "Positive", 1, 4, 0.6, None)])
