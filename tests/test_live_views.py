"""Test live views at their boundary conditions, with per-batch restarts and simulated crashes."""

import json
import random
import time
from concurrent.futures import ThreadPoolExecutor, wait
from datetime import date
from itertools import count

import pytest

from postpulse import schemas
from postpulse.operators.codec import decode_messages
from postpulse.operators.scoring import score
from postpulse.operators.search import TopicRules
from postpulse.plans import live, live_sql
from postpulse.sources.replay import Replay
from postpulse.sources.transport import LINE_LOG, Source
from postpulse.sources.triggers import AVAILABLE_NOW, Trigger, start
from postpulse.streaming.alerts import NegativeAlerts
from postpulse.streaming.dashboard import LiveDashboard
from postpulse.streaming.labeling import PointInTimeScores
from postpulse.streaming.repeats import DeduplicatedMessages
from postpulse.streaming.reposts import RepostMatches
from postpulse.streaming.sessions import AuthorSessions
from postpulse.streaming.statistics import RunningDistinctCounts
from postpulse.streaming.streaks import NegativeStreaks
from postpulse.streaming.trends import HashtagLeaderboard, LiveTrend
from tests.support import (
    WORDS,
    ParquetInputDir,
    assert_matches_sql,
    assert_rows,
    at,
    make_df,
    collect_rows,
    delete_last_commit,
    message,
    collect_column,
    write_tables,
)


class TopicHarness:
    """Publishes posts, given as (arrival time, payload fields), and runs a job to consume them."""

    def __init__(self, spark, folder, lexicon):
        self._inbox = ParquetInputDir(folder, schemas.MESSAGE)
        self._offsets = count()
        self._stream = score(decode_messages(self._inbox.stream(spark)), lexicon)

    def send(self, job, *posts):
        self._inbox.add(
            *(message(next(self._offsets), ts, **fields) for ts, fields in posts)
        )
        job.drain(self._stream)

    def send_after_crash(self, job, *posts):
        delete_last_commit(job.checkpoint)
        self.send(job, *posts)


@pytest.fixture
def topic(spark, lexicon, tmp_path):
    return TopicHarness(spark, tmp_path / "topic", lexicon)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def state_keys(job, field):
    return set(
        collect_column(
            job.spark.read.format("statestore").load(job.checkpoint), f"key.{field}"
        )
    )


def test_replay_delivers_unsorted_log_in_time_order(spark, folder):
    # A single very old timestamp must not push all other rows into one micro-batch.
    rows = [(n, at(n or -(10**7))) for n in (5, 0, 3, 8, 1, 7, 1)]
    log = make_df(spark, "n INT, time TIMESTAMP", rows)
    replay = Replay(log, "time", least_deliveries=3)
    batches = []
    writer = replay.stream.writeStream.foreachBatch(
        lambda batch, _: batches.append(sorted(collect_column(batch, "n")))
    )
    replay.run(lambda trigger: [start(writer, folder, trigger)])
    assert batches == [[0, 1, 1], [3, 5], [7, 8]]


def test_dashboard_orders_late_posts_by_timestamp(spark, lexicon, topic, folder):
    def make_post(text, timestamp):
        return at(), {"text": text, "timestamp": timestamp}

    job = LiveDashboard(spark, folder, lexicon, limit=3)
    assert collect_rows(job.read()) == [(0, 0.0, 0.0, 0, 0, 0, "N/A")]
    topic.send(
        job, make_post("good", 10), make_post("great", 30), make_post("terrible", None)
    )
    topic.send_after_crash(job, make_post("bad", 20), make_post("terrible", 5))
    assert collect_column(job.published.feed(), "text") == ["great", "bad", "good"]
    assert collect_rows(job.read()) == [(3, 0.25, 0.625, 2, 0, 1, "Positive")]


def test_trend_allows_two_hours_of_lateness_despite_future_timestamps(
    spark, topic, folder
):
    def post(created_at, arrived_at):
        return arrived_at, {"text": "good", "created_at": created_at.isoformat()}

    job = LiveTrend(spark, folder)
    topic.send(
        job, post(at(10), at(10)), post(at(days=400), at(11)), post(at(184), at(179))
    )
    topic.send_after_crash(
        job, post(at(59), at(179)), post(at(59), at(179, microseconds=1))
    )
    topic.send(job, post(at(600), at(600)))
    topic.send(job, post(at(601), at(601)))
    assert_rows(
        job.read().select("window_start", "posts"),
        [(at(), 2), (at(180), 1), (at(600), 2)],
    )
    assert state_keys(job, "window.start") == {at(600)}


def test_each_duplicate_extends_deduplication_window(spark, topic, folder):
    job = DeduplicatedMessages(spark, folder)
    post = {"id": 1}
    topic.send(job, (at(30), post), (at(30), post), (at(30), {}), (at(30), {}))
    topic.send_after_crash(job, (at(40), post), (at(100), post), (at(160), post))
    topic.send(job, (at(220, microseconds=1), post), (at(900), {"id": 2}))
    topic.send(job, (at(901), {"id": 2}))
    assert sorted(collect_column(job.read(), "msg_offset")) == [0, 2, 3, 7, 8]
    dedup_state = job.repeats.remembered(int(at(901).timestamp() * 1e6), up_to=9)
    assert set(collect_column(dedup_state, "id")) == {"2"}


def test_messages_from_lagging_partition_are_kept_and_deduplicated(
    spark, topic, folder
):
    job = DeduplicatedMessages(spark, folder)
    for post_id, minute in [(0, 900), (1, 901), (2, 61), (2, 59)]:
        topic.send(job, (at(minute), {"id": post_id}))
    assert sorted(collect_column(job.read(), "id")) == ["0", "1", "2"]


def test_message_behind_watermark_is_stored_as_late_and_logged(
    spark, topic, folder, caplog
):
    job, post = HashtagLeaderboard(spark, folder), {"text": "#tea"}
    topic.send(job, (at(days=3), post))
    topic.send(job, (at(-4, days=3), post), (at(), post))
    assert sorted(collect_column(job.read(), "day")) == [
        date(2025, 3, 5),
        date(2025, 3, 6),
    ]
    assert collect_column(spark.read.parquet(f"{folder}/late"), "broker_time") == [at()]
    assert "1 rows came too late" in caplog.text


def test_follow_processes_new_messages_until_stopped(spark, tmp_path, folder):
    input_dir = ParquetInputDir(tmp_path / "topic", schemas.MESSAGE)
    job = DeduplicatedMessages(spark, folder)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            job.follow, decode_messages(input_dir.stream(spark)), Trigger(1)
        )
        try:
            for offset in range(2):
                input_dir.add(message(offset, at(offset)))
                deadline = time.monotonic() + 120
                while job.read().count() <= offset and not future.done():
                    assert time.monotonic() < deadline
                    time.sleep(0.5)
        finally:
            while wait([future], 0.2).not_done:
                for query in spark.streams.active:
                    query.stop()
    future.result()
    assert job.read().count() == 2


def test_follow_supports_line_log_source(spark, tmp_path, folder):
    lines = ParquetInputDir(tmp_path / "lines", schemas.RECEIVED_LINE)
    lines.add(
        (at(5), json.dumps({"text": "good", "created_at": str(at(1))})),
        (at(6), "made up"),
    )
    config = live.StreamConfig(
        Source(LINE_LOG, lines.path, start="oldest"), folder, AVAILABLE_NOW
    )
    trend = live.stream_hourly_trend(
        spark, write_tables(tmp_path / "data", lexicon=WORDS), config
    )
    assert_rows(trend, [(at(), at(60), 1, 1, 0, 0, 0.5, 0.5)])


def test_alert_fires_once_and_only_for_complete_hour(spark, lexicon, topic, folder):
    def posts(minute, *words):
        return [(at(minute), {"text": f"{word} tea"}) for word in words]

    rules = TopicRules(
        make_df(spark, schemas.TRACKED_TERM, [(1, "drinks", "tea", None)])
    )
    job = NegativeAlerts(spark, folder, lexicon, rules)
    topic.send(job, *posts(10, "bad", "bad", "bad"))
    assert job.read_alerts().isEmpty()
    topic.send(
        job, *posts(59, "good", "good", "good"), *posts(60, "bad", "bad", "terrible")
    )
    topic.send(job, (at(200), {"text": "off topic"}))
    topic.send_after_crash(job, *[(at(201), {"id": 1, "text": "bad tea"})] * 3)
    assert collect_rows(job.read_alerts()) == [("drinks", at(60), 3, 3, 1.0, -1.0)]
    hourly_stats = job.read().select("hour_start", "posts", "is_alert")
    assert_rows(
        hourly_stats, [(at(0), 6, False), (at(60), 3, True), (at(180), 1, False)]
    )


def test_hashtag_enters_leaderboard_with_cumulative_count(spark, topic, folder):
    def make_posts(minute, text, num_posts):
        return [(at(minute), {"text": text})] * num_posts

    job = HashtagLeaderboard(spark, folder, limit=1)
    topic.send(job, *make_posts(1, "#early", 3), *make_posts(1, "good #Late #late", 2))
    topic.send_after_crash(
        job, *make_posts(1_439, "bad #late", 2), *make_posts(1_440, "#early", 1)
    )
    expected = [
        (date(2025, 3, 3), 1, "late", 4, 2, 0, 2),
        (date(2025, 3, 4), 1, "early", 1, 0, 1, 0),
    ]
    assert_rows(job.read(), expected)


def test_session_stays_open_when_inactivity_equals_gap(spark, topic, folder):
    job = AuthorSessions(spark, folder)
    post = {"author_id": 1, "text": "good"}
    after_gap = at(90, microseconds=1)
    assert job.read().isEmpty()
    topic.send(job, (at(0), post), (at(30), post), (at(30), {"text": "anonymous"}))
    topic.send(job, (at(60), post), (after_gap, post), (at(110), post))
    topic.send_after_crash(job, (at(111), post))
    closed_session = ("1", at(0), at(60), 3, 3, 0, 0, 0.5)
    assert_rows(job.read_finished(), [closed_session])
    assert_rows(
        job.read(), [closed_session, ("1", after_gap, at(111), 3, 3, 0, 0, 0.5)]
    )


def test_crash_between_table_write_and_state_commit_does_not_duplicate_session(
    spark, topic, folder
):
    job = AuthorSessions(spark, folder)
    topic.send(job, (at(0), {"author_id": 1}), (at(500), {"author_id": 2}))
    delete_last_commit(job.checkpoint)
    assert collect_column(job.read_finished(), "author_id") == ["1"]
    assert sorted(collect_column(job.read(), "author_id")) == ["1", "2"]


def test_streak_is_retracted_when_late_message_breaks_it(spark, lexicon, topic, folder):
    def make_posts(text, *minutes):
        return [(at(minute), {"author_id": 1, "text": text}) for minute in minutes]

    job = NegativeStreaks(spark, folder, lexicon)
    topic.send(job, *make_posts("bad", 10, 12, 13))
    assert collect_column(job.read(), "posts") == [3]
    topic.send(job, *make_posts("good", 11))
    assert job.read().isEmpty()
    topic.send(job, *make_posts("bad", 500))
    assert collect_rows(job.read()) == [(0, 1, "1", at(12), at(500), 3, -0.5)]


def test_streak_state_is_written_incrementally(spark, lexicon, topic, folder):
    def make_post(minute, author_id):
        return at(minute), {"id": minute, "author_id": author_id, "text": "bad"}

    job = NegativeStreaks(spark, folder, lexicon)
    topic.send(job, *(make_post(minute, minute) for minute in range(1_000)))
    topic.send(job, make_post(1_000, 0))
    for table in ("seen", "pieces", "open", "streaks"):
        assert (
            spark.read.parquet(f"{folder}/{table}").filter("version = 1").count() <= 3
        )
    assert job.open_runs.current().count() > 990


def test_streak_is_emitted_at_three_posts_and_extended(spark, lexicon, topic, folder):
    def make_posts(day, *texts):
        return [(at(days=day), {"author_id": 1, "text": text}) for text in texts]

    job = NegativeStreaks(spark, folder, lexicon)
    topic.send(job, *make_posts(0, "bad", "good", "bad", "bad"))
    assert job.read().isEmpty()
    topic.send(job, *make_posts(5, "bad"))
    assert collect_rows(job.read()) == [(0, 2, "1", at(), at(days=5), 3, -0.5)]
    topic.send_after_crash(job, *make_posts(9, "terrible", "no opinion", "bad", "bad"))
    assert collect_rows(job.read()) == [(0, 2, "1", at(), at(days=9), 4, -0.625)]


def test_distinct_counts_persist_across_restart(spark, topic, folder):
    job = RunningDistinctCounts(spark, folder)
    topic.send(job, *((at(), {"id": n, "author_id": ""}) for n in range(20)))
    topic.send_after_crash(
        job, *((at(), {"id": n}) for n in range(30)), (at(), {"text": "bad"})
    )
    assert_rows(job.read(), [("Neutral", 50, 30, 1), ("Negative", 1, 0, 0)])


def test_lexicon_edit_applies_to_next_batch(spark, topic, folder):
    edits = []
    words = make_df(spark, schemas.LEXICON, WORDS)
    job = PointInTimeScores(
        spark, folder, words, lambda: make_df(spark, schemas.LEXICON_EDIT, edits)
    )
    topic.send(job, (at(1), {"text": "good"}))
    edits.append((1, "set", "good", -0.9, 0.5, 1.0, at(0)))
    topic.send_after_crash(job, (at(2), {"text": "good"}))
    assert_rows(job.read().select("msg_offset", "polarity"), [(0, 0.5), (1, -0.9)])


def test_repost_matches_original_within_six_hours(spark, lexicon, tmp_path, folder):
    schema = "post_id LONG, author_id LONG, text STRING, fetched_at TIMESTAMP"
    input_dir = ParquetInputDir(tmp_path / "fetched", schema)
    job = RepostMatches(
        spark, folder, lexicon, make_df(spark, schemas.ACCOUNT, [(1, "Ann", 0)])
    )
    repost = "RT @Ann: bad"
    input_dir.add(
        (10, 1, "bad", at(0)), (10, 1, "bad", at(100)), (11, 2, repost, at(40))
    )
    job.drain(input_dir.stream(spark))
    delete_last_commit(job.checkpoint)
    input_dir.add(
        (12, 2, repost, at(460)), (13, 2, repost, at(460.1)), (14, 1, "good", at(900))
    )
    job.drain(input_dir.stream(spark))
    assert_rows(
        job.read(), [(10, 11, "Negative", 2_400.0), (10, 12, "Negative", 21_600.0)]
    )

    input_dir.add((15, 2, repost, at(101)))
    job.drain(input_dir.stream(spark))
    assert_rows(job.read().filter("repost_id = 15"), [(10, 15, "Negative", 60.0)])
    state_updates = spark.read.parquet(f"{folder}/sightings").filter("version = 2")
    assert collect_column(state_updates, "post_id") == [15]


def test_repost_matching_agrees_with_sql_for_frequently_fetched_posts(spark, tmp_path):
    rng = random.Random(9)

    def make_search_result(post_id, text):
        fetched_at = at(
            rng.choice([0, 1, 359, 360, 361, 800]), seconds=rng.randrange(60)
        )
        return {
            "post_id": post_id,
            "author_id": 1,
            "text": text,
            "fetched_at": fetched_at,
        }

    rows = [
        make_search_result(rng.choice([1, 1, 1, 1, 2, 3]), "bad") for _ in range(60)
    ]
    rows += [
        make_search_result(rng.randrange(3, 300), "RT @Ann: bad") for _ in range(400)
    ]
    accounts = [(1, "Ann", 0)]
    data_dir = write_tables(
        tmp_path, search_results=rows, accounts=accounts, lexicon=WORDS
    )
    matches = live.stream_repost_matches(spark, data_dir)
    assert_matches_sql(matches, live_sql.STREAM_REPOST_MATCHES, data_dir)
