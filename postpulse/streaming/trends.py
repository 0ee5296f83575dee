"""Streaming trends: sentiment per event-time window and top hashtags per day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.functions import aggregates as agg
from postpulse.functions.clock import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    parse_created_at,
    seconds_between,
    utc_day,
)
from postpulse.functions.entities import explode_hashtags
from postpulse.functions.labels import COUNT_COLUMNS
from postpulse.operators.frames import union_by_name, compute_once
from postpulse.operators.ordering import top_n_per_group
from postpulse.reports.trends import sentiment_trend
from postpulse.session import ARRIVAL_DISORDER
from postpulse.sources.versions import UpsertTable
from postpulse.streaming.live import (
    PublishingJob,
    commit_stateful,
    with_arrival_watermark,
)

_WINDOW_SCHEMA = f"""
    window_start TIMESTAMP, window_end TIMESTAMP, posts BIGINT, {schemas.LABEL_COUNTS},
    avg_polarity DOUBLE, avg_subjectivity DOUBLE"""
_LEADERBOARD_SCHEMA = (
    f"day DATE, position INT, hashtag STRING, posts BIGINT, {schemas.LABEL_COUNTS}"
)


class LiveTrend(PublishingJob):
    """Upserts windowed aggregates of a scored stream, optionally grouped by string ``keys``.

    A message is included if its event time is at most ``max_delay`` seconds before and ``max_lead``
    seconds after its arrival. This filter runs before the watermark, so a future-dated post cannot
    advance the watermark past on-time posts, and results do not depend on batch boundaries.
    """

    output_mode = "update"
    forgets = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        duration: str = "1 hour",
        slide: str | None = None,
        keys: Sequence[str] = (),
        max_delay: int = 2 * SECONDS_PER_HOUR,
        max_lead: int = 5 * SECONDS_PER_MINUTE,
    ):
        super().__init__(spark, folder)
        self._duration = duration
        self._slide = slide
        self._keys = keys
        self._max_delay = max_delay
        self._max_lead = max_lead
        schema = ", ".join([*(f"{key} STRING" for key in keys), _WINDOW_SCHEMA])
        self._trend = UpsertTable(
            spark,
            f"{self.folder}/trend",
            schema,
            [*keys, "window_start"],
            full_every=60,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        delay = seconds_between("event_time", "broker_time")
        watermark_delay = (
            self._max_delay + self._max_lead + ARRIVAL_DISORDER.of(self.spark)
        )
        on_time_messages = (
            compute_once(stream, "event_time", parse_created_at("created_at"))
            .filter(delay.between(-self._max_lead, self._max_delay))
            .withWatermark("event_time", f"{watermark_delay} seconds")
        )
        return sentiment_trend(
            on_time_messages, self._duration, self._slide, self._keys
        )

    def publish(self, batch: DataFrame, batch_id: int) -> None:
        commit_stateful(self._trend.update, batch, batch_id)

    def read(self) -> DataFrame:
        return self._trend.current()


class HashtagLeaderboard(PublishingJob):
    """Publishes the top hashtags per day from a scored stream after every batch.

    State holds counts for all hashtags of the current day. Counts only increase, so a hashtag absent
    from a batch cannot enter the leaderboard. Only previous entries and updated counts are ranked.
    """

    output_mode = "update"
    forgets = True

    def __init__(self, spark: SparkSession, folder: str, limit: int = 10):
        super().__init__(spark, folder)
        self._limit = limit
        self._board = self.snapshots("board", _LEADERBOARD_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Predicate pushdown applies this filter first, so messages without "#" are never scored.
        tagged = stream.filter(F.col("text").contains("#"))
        return (
            with_arrival_watermark(
                tagged.select(explode_hashtags("text"), "broker_time", "sentiment")
            )
            .groupBy(F.window("broker_time", "1 day"), "hashtag")
            .agg(agg.count(), *agg.label_counts())
            .withColumn("day", utc_day("window.start"))
        )

    def publish(self, batch: DataFrame, batch_id: int) -> None:
        candidates = (
            union_by_name(batch, self._board.snapshot(batch_id - 1))
            .groupBy("day", "hashtag")
            .agg(*(F.max(name).alias(name) for name in ("posts", *COUNT_COLUMNS)))
        )
        leaderboard = top_n_per_group(
            candidates, ["day"], [F.desc("posts"), "hashtag"], self._limit
        )
        commit_stateful(self._board.write, leaderboard, batch_id)

    def read(self) -> DataFrame:
        return self._board.snapshot()
