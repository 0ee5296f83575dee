"""Base classes and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from postpulse.session import ARRIVAL_DISORDER, session_settings
from postpulse.sources import triggers
from postpulse.sources.triggers import (
    IMMEDIATE,
    AVAILABLE_NOW,
    EVERY_MINUTE,
    Trigger,
    await_all,
    running,
)
from postpulse.sources.versions import SnapshotTable, VersionedTable
from postpulse.streaming.intake import IDENTITY_TRANSFORM, CatchUpBuffer, RowTransform

_NO_DATA_BATCHES_CONF = "spark.sql.streaming.noDataMicroBatches.enabled"
_MIN_PAUSE_SECONDS = 0.5


def with_arrival_watermark(messages: DataFrame) -> DataFrame:
    """Add a watermark on ``broker_time``, so sender clock skew cannot expire state early."""
    delay_seconds = ARRIVAL_DISORDER.of(messages.sparkSession)
    return messages.withWatermark("broker_time", f"{delay_seconds} seconds")


class LiveJob(ABC):
    """A streaming job that stores its checkpoint and tables in one folder.

    Restarting with the same folder resumes the job. ``read`` works at any time, from any session.
    Set ``minds_order`` if the job requires batches in arrival order. Set ``forgets`` if it also
    expires state and so cannot process messages older than its watermark.
    """

    minds_order = False
    forgets = False

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.checkpoint = f"{self.folder}/checkpoint"

    @abstractmethod
    def start(
        self, stream: DataFrame, trigger: Trigger = EVERY_MINUTE
    ) -> StreamingQuery:
        """Start or resume the job on an already ordered stream, such as a replay."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the results published so far."""

    def follow(
        self,
        stream: DataFrame,
        trigger: Trigger = EVERY_MINUTE,
        transform: RowTransform = IDENTITY_TRANSFORM,
    ) -> None:
        """Apply ``transform`` to a stream and run the job until it finishes, is stopped or fails.

        The stream's partitions may lag behind each other by any amount. If a message still arrives
        too late for a job that expires state, it is written to the job's ``late`` table.
        """
        if transform is IDENTITY_TRANSFORM and not (self.minds_order or self.forgets):
            await_all([self.start(stream, trigger)])
            return
        allowed_lateness = ARRIVAL_DISORDER.of(self.spark) if self.forgets else None
        buffer = CatchUpBuffer(stream, transform, self.folder, allowed_lateness)
        buffer.advance()
        query = self.start(
            buffer.stream(), AVAILABLE_NOW if trigger == AVAILABLE_NOW else IMMEDIATE
        )
        with running([query]):
            while not query.awaitTermination(
                max(trigger.seconds or 0, _MIN_PAUSE_SECONDS)
            ):
                if trigger != AVAILABLE_NOW:
                    buffer.advance()

    def drain(self, stream: DataFrame) -> None:
        """Process all available data, then stop."""
        self.follow(stream, AVAILABLE_NOW)


class PublishingJob(LiveJob):
    """A streaming job that commits each micro-batch to its tables, versioned by batch ID.

    Writes are idempotent: replaying an already committed batch after a failure changes nothing.
    """

    output_mode = "append"

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query, including stateful ones."""
        return stream

    @abstractmethod
    def publish(self, batch: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of prepared rows."""

    def start(
        self, stream: DataFrame, trigger: Trigger = EVERY_MINUTE
    ) -> StreamingQuery:
        writer = self.prepare(stream).writeStream.outputMode(self.output_mode)
        # No output here waits for the watermark, so the next non-empty batch can evict expired state.
        with session_settings(self.spark, {_NO_DATA_BATCHES_CONF: False}):
            return triggers.start(
                writer.foreachBatch(self.publish), self.checkpoint, trigger
            )

    def table(self, name: str, schema: str) -> VersionedTable:
        """Return a table in the job's folder that retains every version."""
        return VersionedTable(self.spark, f"{self.folder}/{name}", schema)

    def snapshots(self, name: str, schema: str) -> SnapshotTable:
        """Return a table in the job's folder where each version replaces the previous one."""
        return SnapshotTable(self.spark, f"{self.folder}/{name}", schema)


def commit_stateful(
    write: Callable[[DataFrame, int], bool], df: DataFrame, batch_id: int
) -> None:
    """Commit a stateful operator's output. The operator must run even for a replayed batch."""
    if not write(df, batch_id):
        df.write.save(format="noop", mode="append")
