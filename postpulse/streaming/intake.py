"""Ingestion for streaming jobs: decoding, row-level transforms and staging."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse import schemas
from postpulse.functions.clock import MICROS_PER_SECOND, epoch_seconds
from postpulse.operators.codec import decode_lines, decode_messages
from postpulse.operators.scoring import Lexicon, score
from postpulse.sources import triggers
from postpulse.sources.tables import empty_dataframe
from postpulse.sources.transport import Source
from postpulse.sources.triggers import AVAILABLE_NOW, Trigger, await_all
from postpulse.sources.versions import (
    MIN_TIMESTAMP_MICROS,
    TimeIndexedTable,
    VersionedTable,
    get_schema_ddl,
    versioned_table_like,
)
from postpulse.sources.workspace import cached

_PENDING = "_waiting"

_log = logging.getLogger(__name__)


def read_posts(spark: SparkSession, source: Source, checkpoint_dir: str) -> DataFrame:
    """Read any source as a stream of decoded messages.

    JSON lines have no partition, offset, ID, author or language. Their receive time is used as both
    the arrival time and the ingest time.
    """
    raw_df = source.stream(spark, checkpoint_dir)
    if not source.carries_lines:
        return decode_messages(raw_df)
    received_at = (
        F.col("received_at")
        if "received_at" in raw_df.columns
        else F.current_timestamp()
    )
    exprs = {"broker_time": received_at, "timestamp": epoch_seconds(received_at)}
    exprs |= {name: F.col(name) for name in schemas.column_names(schemas.LINE)}
    fields = empty_dataframe(spark, f"{schemas.ARRIVAL}, {schemas.POST}").dtypes
    return decode_lines(raw_df).select(
        *(
            exprs.get(name, F.lit(None)).cast(data_type).alias(name)
            for name, data_type in fields
        )
    )


@dataclass(frozen=True)
class RowTransform:
    """A transform that processes each row independently, such as scoring.

    A lexicon too large to inline in the query plan requires a join that Spark can run only in batch
    mode. Transforms with ``needs_batches`` set are applied during staging, with the same result.
    """

    apply: Callable[[DataFrame], DataFrame]
    needs_batches: bool = False

    def schema(self, stream_df: DataFrame) -> str:
        """Return the transform's output schema for ``stream_df`` as a DDL string."""
        df = (
            empty_dataframe(stream_df.sparkSession, get_schema_ddl(stream_df))
            if self.needs_batches
            else stream_df
        )
        return get_schema_ddl(self.apply(df))


IDENTITY_TRANSFORM = RowTransform(lambda df: df)


def make_scoring_transform(lexicon: Lexicon) -> RowTransform:
    """Return a transform that scores posts with ``lexicon``."""
    return RowTransform(
        lambda posts_df: score(posts_df, lexicon), not lexicon.is_inline
    )


class StagedStream:
    """Transforms and stages each micro-batch. Any number of queries can read ``stream()``."""

    def __init__(self, source: DataFrame, transform: RowTransform, folder: str):
        self._source = source
        self._step = transform
        self._checkpoint = f"{folder}/checkpoint"
        self._batches = VersionedTable(
            source.sparkSession, f"{folder}/rows", transform.schema(source)
        )

    def start(self, trigger: Trigger) -> StreamingQuery:
        """Start or resume the staging query."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._batches.write(self._step.apply(batch_df), batch_id)

        writer = self._source.writeStream.foreachBatch(write_batch)
        return triggers.start(writer, self._checkpoint, trigger)

    def stream(self) -> DataFrame:
        """Read existing and future staged batches as a stream."""
        return self._batches.stream()


class CatchUpBuffer:
    """Buffers a topic's messages and delivers them only once all partitions have caught up.

    Spark reads partitions at different rates, so a job that evicts state by the latest arrival time
    would lose rows from a lagging partition. Batches are therefore buffered until the source is
    drained and then delivered together, regardless of the lag between partitions.

    Broker clock skew can still make a row older than a previous delivery. If ``allowed_lateness``
    is set, rows at least that many seconds behind the delivered high watermark are written to the
    ``late`` table instead, and a warning is logged.
    """

    def __init__(
        self,
        source: DataFrame,
        transform: RowTransform,
        folder: str,
        allowed_lateness: int | None,
    ):
        spark = source.sparkSession
        schema = transform.schema(source)
        self._source = source
        self._step = transform
        self._patience = allowed_lateness
        self._folder = folder
        self._waiting = TimeIndexedTable(
            spark, f"{folder}/delivered/{_PENDING}", schema
        )
        self._delivered = TimeIndexedTable(spark, f"{folder}/delivered", schema)
        self._late = versioned_table_like(source, f"{folder}/late")

    def stream(self) -> DataFrame:
        """Read the delivered rows as a stream."""
        return self._delivered.stream()

    def advance(self) -> None:
        """Buffer all available source data and deliver it as a single version."""
        writer = self._source.writeStream.foreachBatch(self._receive)
        await_all([triggers.start(writer, f"{self._folder}/intake", AVAILABLE_NOW)])
        if self._waiting.next_version():
            self._delivered.adopt(_PENDING, self._waiting.clock())

    def _receive(self, batch_df: DataFrame, batch_id: int) -> None:
        arrival_micros = F.unix_micros("broker_time")
        is_late = F.lit(False)
        if self._patience is not None:
            cutoff_micros = self._delivered.clock() - self._patience * MICROS_PER_SECOND
            is_late = F.coalesce(arrival_micros <= cutoff_micros, F.lit(True))
        with cached(batch_df):
            max_arrival = F.coalesce(F.max(arrival_micros), F.lit(MIN_TIMESTAMP_MICROS))
            max_arrival, late_count = batch_df.agg(
                max_arrival, F.count_if(is_late)
            ).first()
            if late_count:
                self._late.write(batch_df.filter(is_late), batch_id)
                _log.warning(
                    "%d rows came too late; see %s/late", late_count, self._folder
                )
            self._waiting.append(
                self._step.apply(batch_df.filter(~is_late)), batch_id, max_arrival
            )
