"""Tests for the streaming consumer, including restarts, crash recovery and sink failures."""

import json
import shutil
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from postpulse import schemas
from postpulse.operators.codec import decode_messages
from postpulse.plans import ingest
from postpulse.reports.dashboard import feed
from postpulse.sources.scored import write_scored
from postpulse.sources.transport import LINE_LOG, TOPIC_FOLDER, Source
from postpulse.sources.triggers import IMMEDIATE, AVAILABLE_NOW, Trigger, running
from postpulse.streaming.consumer import CONSOLE, Consumer
from postpulse.streaming.statistics import RunningStatistics
from tests.support import (
    ParquetInputDir,
    assert_rows,
    at,
    delete_last_commit,
    message,
    collect_column,
)


@pytest.fixture
def inbox(spark, tmp_path):
    return ParquetInputDir(tmp_path / "topic", schemas.MESSAGE)


@pytest.fixture
def source(inbox):
    return Source(TOPIC_FOLDER, inbox.path, start="oldest")


@pytest.fixture
def new_consumer(spark, lexicon, tmp_path):
    def make_consumer(**sinks):
        return Consumer(
            spark, lexicon, f"{tmp_path}/table", f"{tmp_path}/checkpoints", **sinks
        )

    return make_consumer


def test_all_sinks_are_exactly_once_after_crash(inbox, source, new_consumer, tmp_path):
    consumer = new_consumer(
        statistics=f"{tmp_path}/statistics", monitor=f"{tmp_path}/monitor"
    )
    inbox.add(message(0, at(), text="good"), message(1, at()))
    consumer.run(source, AVAILABLE_NOW)
    for checkpoint in (
        "journal/checkpoint",
        "table",
        "monitor",
        "../statistics/checkpoint",
    ):
        delete_last_commit(f"{tmp_path}/checkpoints/{checkpoint}")
    inbox.add(message(2, at(), text="great"), message(3, at(), text="good"))
    consumer.run(source, AVAILABLE_NOW)

    expected_posts = [("good", 0.5), ("good", 0.5), ("great", 0.75), (None, 0.0)]
    assert_rows(consumer.read_table().select("text", "polarity"), expected_posts)
    assert_rows(consumer.read_monitor().select("text", "polarity"), expected_posts)
    expected_statistics = [
        ("Positive", 3, 1.75 / 3, 1.75 / 3),
        ("Neutral", 1, 0.0, 0.0),
    ]
    assert_rows(consumer.read_statistics(), expected_statistics)


def test_start_newest_skips_only_messages_before_first_run(inbox, new_consumer):
    consumer = new_consumer()
    latest_source = Source(TOPIC_FOLDER, inbox.path)
    inbox.add(message(0, at(), text="before"))
    consumer.run(latest_source, AVAILABLE_NOW)
    inbox.add(message(1, at(), text="while stopped"))
    consumer.run(latest_source, AVAILABLE_NOW)
    assert_rows(consumer.read_table().select("text"), [("while stopped",)])


def test_external_scorer_overrides_lexicon(inbox, source, new_consumer):
    consumer = replace(new_consumer(), scorer=lambda: lambda text: (-1 / len(text), 1))
    inbox.add(message(0, at(), text="#good"), message(1, at(), text="?!"))
    consumer.run(source, AVAILABLE_NOW)
    scored_df = consumer.read_table().select("cleaned_text", "polarity", "sentiment")
    assert_rows(scored_df, [("good", -0.25, "Negative"), ("", 0.0, "Neutral")])


def test_feed_orders_lines_newest_first(spark, new_consumer, tmp_path):
    consumer = new_consumer()
    input_dir = ParquetInputDir(tmp_path / "lines", schemas.RECEIVED_LINE)
    for minute, text in enumerate(["older", "newer"]):
        input_dir.add((at(minute), json.dumps({"text": text})))
        consumer.run(Source(LINE_LOG, input_dir.path, start="oldest"), AVAILABLE_NOW)
    assert collect_column(feed(consumer.read_table()), "text") == ["newer", "older"]


def test_table_ignores_uncommitted_files_and_rejects_batch_writes(
    inbox, source, new_consumer
):
    consumer = new_consumer()
    inbox.add(message(0, at(), text="good"))
    consumer.run(source, AVAILABLE_NOW)
    shutil.copy(
        next(Path(consumer.table).rglob("*.parquet")), f"{consumer.table}/stray.parquet"
    )
    assert consumer.read_table().count() == 1
    with pytest.raises(ValueError, match="belongs to a stream"):
        write_scored(consumer.read_table(), consumer.table)


def test_console_sink_prints_posts_and_statistics(
    spark, inbox, new_consumer, tmp_path, capsys
):
    consumer = new_consumer(statistics=f"{tmp_path}/statistics", monitor=CONSOLE)
    queries = consumer.start(decode_messages(inbox.stream(spark)), IMMEDIATE)
    with running(queries):
        inbox.add(*(message(n, at(), text="good") for n in range(30)))
        for query in queries:
            query.processAllAvailable()
    stdout = capsys.readouterr().out
    expected_row = (
        '{"text":"good","polarity":0.5,"subjectivity":0.5,"sentiment":"Positive"}'
    )
    assert stdout.count(expected_row) == 30
    assert "|Positive |30" in stdout


def test_monitor_and_statistics_do_not_wait_for_table_trigger(
    spark, inbox, new_consumer, tmp_path
):
    consumer = new_consumer(
        statistics=f"{tmp_path}/statistics", monitor=f"{tmp_path}/monitor"
    )
    *live_queries, table_query = consumer.start(
        decode_messages(inbox.stream(spark)), Trigger(10**9)
    )
    with running([*live_queries, table_query]):
        while table_query.status["message"] != "Waiting for next trigger":
            assert not table_query.awaitTermination(0.1)
        inbox.add(message(0, at(), text="good"))
        for query in live_queries:
            query.processAllAvailable()
        outputs = (
            consumer.read_monitor(),
            consumer.read_statistics(),
            consumer.read_table(),
        )
        assert [df.count() for df in outputs] == [1, 1, 0]


def test_adding_sink_fails_if_table_was_started_without_journal(
    inbox, source, new_consumer
):
    inbox.add(message(0, at(), text="good"))
    new_consumer().run(source, AVAILABLE_NOW)
    with pytest.raises(ValueError, match="without a journal"):
        new_consumer(monitor=CONSOLE).run(source, AVAILABLE_NOW)


def test_sink_failure_stops_all_queries(
    spark, inbox, source, new_consumer, tmp_path, monkeypatch
):
    def fail(*_):
        raise OSError("made-up failure")

    monkeypatch.setattr(RunningStatistics, "publish", fail)
    inbox.add(message(0, at(), text="good"))
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        new_consumer(statistics=f"{tmp_path}/statistics").run(source, IMMEDIATE)
    assert not spark.streams.active


def test_consume_topic_to_table_is_idempotent(spark, odd_dir, tmp_path):
    counts = [
        ingest.consume_topic_to_table(spark, odd_dir, str(tmp_path)).count()
        for _ in "12"
    ]
    assert (
        counts == [spark.read.parquet(f"{odd_dir}/topic_messages.parquet").count()] * 2
    )
