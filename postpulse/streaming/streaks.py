"""Detect streaks of consecutive negative posts per author."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.functions import aggregates as agg
from postpulse.functions.clock import MICROS_PER_SECOND
from postpulse.functions.labels import NEGATIVE
from postpulse.operators.frames import union_by_name
from postpulse.operators.joins import lookup_join
from postpulse.operators.ordering import (
    descending,
    partition_by_range,
    with_preceding_aggregates,
)
from postpulse.operators.scoring import Lexicon, score
from postpulse.session import ARRIVAL_DISORDER
from postpulse.sources.versions import NO_VERSION, UpsertTable, TimeIndexedTable
from postpulse.sources.workspace import cached, checkpoint
from postpulse.streaming.live import PublishingJob
from postpulse.streaming.repeats import MessageDeduplicator

_STREAK_SCHEMA = f"""
    {schemas.POSITION}, author_id STRING, started_at TIMESTAMP, ended_at TIMESTAMP, posts BIGINT,
    polarity_sum DOUBLE"""
_ARRIVAL_ORDER = ("started_at", *schemas.POSITION_COLUMNS)
_BATCHES_PER_FULL_SNAPSHOT = 240


class NegativeStreaks(PublishingJob):
    """Publishes each streak of at least ``least_posts`` negative messages, updating it as it grows.

    A streak ends only when its author posts a non-negative message, so each author's open streak is
    stored as a single row. A batch loads the open streaks of its authors and writes only changes.
    Streaks are detected with windows and aggregates rather than per-key state functions, which
    would send all messages of a high-volume author through one task.

    To tolerate broker clock skew, messages are stored individually and merged into the open streaks
    only once the watermark passes them. Until then, out-of-order messages are still sequenced
    correctly, and a streak that turns out to have been interrupted is retracted.
    """

    forgets = True

    def __init__(
        self, spark: SparkSession, folder: str, lexicon: Lexicon, least_posts: int = 3
    ):
        super().__init__(spark, folder)
        self._lexicon = lexicon
        self._least_posts = least_posts
        self._repeats = MessageDeduplicator(spark, self.folder)
        self._pieces = TimeIndexedTable(spark, f"{self.folder}/pieces", _STREAK_SCHEMA)
        self.open_runs = self._runs_by("open", ["author_id"])
        self._streaks = self._runs_by("streaks", schemas.POSITION_COLUMNS)

    def publish(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            segments = self._as_pieces(self._repeats.passing(batch, batch_id))
            self._pieces.append(segments, batch_id, self._repeats.seen.clock(batch_id))
        negative_segments = _with_later_breaks(
            self._pieces_in_play(batch_id), self._is_settled(batch_id)
        )

        # Delete existing rows with tombstones (posts = 0) unless a new row has the same key.
        tombstones = negative_segments.filter("is_old").withColumn("posts", F.lit(0))
        streaks = _merge_streak_segments(negative_segments, "later_breaks").filter(
            F.col("posts") >= self._least_posts
        )
        self._streaks.update(
            _get_longest_streaks(schemas.POSITION_COLUMNS, streaks, tombstones),
            batch_id,
        )
        open_streaks = _merge_streak_segments(
            negative_segments.filter("is_settled AND later_settled_breaks = 0")
        )
        self.open_runs.update(
            _get_longest_streaks(["author_id"], open_streaks, tombstones), batch_id
        )

    def read(self) -> DataFrame:
        avg_polarity = F.col("polarity_sum") / F.col("posts")
        return (
            self._streaks.current()
            .withColumn("avg_polarity", avg_polarity)
            .drop("polarity_sum")
        )

    def _runs_by(self, name: str, keys: list[str]) -> UpsertTable:
        path = f"{self.folder}/{name}"
        return UpsertTable(
            self.spark,
            path,
            _STREAK_SCHEMA,
            keys,
            _BATCHES_PER_FULL_SNAPSHOT,
            "posts > 0",
        )

    def _as_pieces(self, messages: DataFrame) -> DataFrame:
        """Convert each message to a streak segment, or to a break (0 posts) if it is non-negative."""
        return score(messages.filter("author_id IS NOT NULL"), self._lexicon).select(
            *schemas.POSITION_COLUMNS,
            "author_id",
            F.col("broker_time").alias("started_at"),
            F.col("broker_time").alias("ended_at"),
            (F.col("sentiment") == NEGATIVE).cast("long").alias("posts"),
            F.col("polarity").alias("polarity_sum"),
        )

    def _horizon(self, batch_id: int) -> int:
        return (
            self._pieces.clock(batch_id)
            - ARRIVAL_DISORDER.of(self.spark) * MICROS_PER_SECOND
        )

    def _is_settled(self, batch_id: int) -> Column:
        return F.unix_micros("started_at") < self._horizon(batch_id)

    def _pieces_in_play(self, batch_id: int) -> DataFrame:
        """Return a batch's segments plus the state of authors with new or newly finalized ones."""
        new_segments = self._pieces.snapshot(batch_id)
        prev_batch_id = batch_id - 1
        pending = self._pieces.since(
            self._horizon(prev_batch_id), prev_batch_id
        ).filter(~self._is_settled(prev_batch_id))
        state = union_by_name(self.open_runs.history(prev_batch_id), pending)
        if self._pieces.newest(prev_batch_id) != NO_VERSION:
            authors = union_by_name(
                new_segments, pending.filter(self._is_settled(batch_id))
            ).select("author_id")
            state = lookup_join(state, authors.distinct(), ["author_id"], "left_semi")
        open_streaks = self.open_runs.resolve(state.filter("version IS NOT NULL"))
        old_segments = union_by_name(
            open_streaks, state.filter("version IS NULL")
        ).withColumn("is_old", F.lit(True))
        return union_by_name(new_segments, old_segments)


def _get_longest_streaks(keys: list[str], *streak_dfs: DataFrame) -> DataFrame:
    longest = F.max_by(F.struct(*schemas.column_names(_STREAK_SCHEMA)), "posts").alias(
        "run"
    )
    return union_by_name(*streak_dfs).groupBy(keys).agg(longest).select("run.*")


def _with_later_breaks(segments: DataFrame, is_finalized: Column) -> DataFrame:
    """Return the negative segments with counts of subsequent breaks, both total and finalized."""
    order = descending(_ARRIVAL_ORDER)
    is_break = F.col("posts") == 0
    break_conditions = {
        "later_breaks": is_break,
        "later_settled_breaks": is_break & F.col("is_settled"),
    }
    with_break_counts = with_preceding_aggregates(
        checkpoint(
            partition_by_range(
                segments.withColumn("is_settled", is_finalized), ["author_id", *order]
            )
        ),
        keys=["author_id"],
        order=order,
        chunk="range_no",
        sums={
            name: condition.cast("int") for name, condition in break_conditions.items()
        },
    )
    return checkpoint(with_break_counts.filter(~is_break))


def _merge_streak_segments(segments: DataFrame, *keys: str) -> DataFrame:
    """Merge segments per author. Those with equal counts of subsequent breaks form one streak."""
    streaks = segments.groupBy("author_id", *keys).agg(
        F.min(F.struct(*_ARRIVAL_ORDER)).alias("first"),
        F.max("ended_at").alias("ended_at"),
        *agg.sum_columns("posts", "polarity_sum"),
    )
    return streaks.select("*", "first.*")
