"""Sources and sinks that carry posts from producer to consumer, as topic messages or JSON lines.

A topic is a Kafka topic or a directory of Parquet files. A JSON Lines source is a socket, a
directory of text files or a Parquet log of received lines. Kafka requires the
``spark-sql-kafka-0-10`` package.
"""

import time
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse import schemas
from postpulse.sources.files import Folder, escape_glob
from postpulse.sources.tables import repartition_small_input
from postpulse.sources.triggers import EVERY_MINUTE, Trigger, start

KAFKA = "kafka"
TOPIC_FOLDER = "topic-folder"
SOCKET = "socket"
LINE_FOLDER = "line-folder"
LINE_LOG = "line-log"

TOPIC_KINDS = (KAFKA, TOPIC_FOLDER)
SOURCE_KINDS = (*TOPIC_KINDS, SOCKET, LINE_FOLDER, LINE_LOG)
DESTINATION_KINDS = (*TOPIC_KINDS, LINE_FOLDER)
START_POSITIONS = {"newest": "latest", "oldest": "earliest"}

DEFAULT_BROKERS = "localhost:9092"
DEFAULT_TOPIC = "posts"

_TEXT_FILES = {"format": "text", "lineSep": "\n"}
_FILE_READERS = {
    TOPIC_FOLDER: {"format": "parquet", "schema": schemas.MESSAGE},
    LINE_LOG: {"format": "parquet", "schema": schemas.RECEIVED_LINE},
    LINE_FOLDER: _TEXT_FILES,
}


def _validate_choice(setting: str, value: str, allowed: tuple[str, ...]) -> None:
    if value not in allowed:
        raise ValueError(
            f"unknown {setting} {value!r}; choose one of {', '.join(allowed)}"
        )


@dataclass(frozen=True)
class Source:
    """The consumer's input. ``address`` is a broker list, a directory or ``host:port``.

    ``start`` applies only to the first run; later runs resume from the checkpoint. ``options`` are
    passed to the Spark reader, e.g. ``maxOffsetsPerTrigger``, ``minPartitions`` or
    ``maxFilesPerTrigger``. A socket source is not replayable, so use it only for testing.
    """

    kind: str = KAFKA
    address: str = DEFAULT_BROKERS
    topic: str = DEFAULT_TOPIC
    start: str = "newest"
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        _validate_choice("source", self.kind, SOURCE_KINDS)
        _validate_choice("start position", self.start, tuple(START_POSITIONS))

    @property
    def carries_lines(self) -> bool:
        """Whether records have a ``json_line`` column rather than a message ``payload``."""
        return self.kind not in TOPIC_KINDS

    def reader_options(self) -> dict[str, str]:
        """Return the format and options for the Spark reader."""
        if self.kind == KAFKA:
            base_options = {
                "format": "kafka",
                "kafka.bootstrap.servers": self.address,
                "subscribe": self.topic,
                "startingOffsets": START_POSITIONS[self.start],
            }
        elif self.kind == SOCKET:
            host, _, port = self.address.rpartition(":")
            base_options = {"format": "socket", "host": host, "port": port}
        else:
            base_options = {**_FILE_READERS[self.kind], "path": self.address}
        return {**base_options, **self.options}

    def shape(self, raw_df: DataFrame) -> DataFrame:
        """Normalize raw source records to the ``json_line`` or message schema."""
        if self.kind == LINE_LOG:
            return raw_df.select("received_at", "json_line")
        if self.carries_lines:
            return raw_df.select(F.col("value").alias("json_line"))
        if self.kind == KAFKA:
            return raw_df.select(
                F.col("partition").cast("long").alias("partition_no"),
                F.col("offset").alias("msg_offset"),
                F.col("timestamp").alias("broker_time"),
                F.col("value").alias("payload"),
            )
        # Fall back to file metadata for messages without a broker-assigned partition and offset.
        return raw_df.select(
            F.coalesce("partition_no", F.xxhash64("_metadata.file_path")).alias(
                "partition_no"
            ),
            F.coalesce("msg_offset", "_metadata.row_index").alias("msg_offset"),
            "broker_time",
            "payload",
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records retained by the source as a batch DataFrame."""
        options = self.reader_options()
        options.pop("startingOffsets", None)
        return self.shape(spark.read.load(**options))

    def stream(self, spark: SparkSession, checkpoint_dir: str) -> DataFrame:
        """Read the source as a stream, for a job that stores its state in ``checkpoint_dir``."""
        options = self.reader_options()
        if self.kind not in _FILE_READERS:
            return self.shape(spark.readStream.load(**options))
        is_single_file = Folder(spark, self.address).is_file()
        if is_single_file:
            # The file stream source rejects a single file path but accepts a glob that matches it.
            options["path"] = f"{escape_glob(self.address[:-1])}[{self.address[-1]}]"
        raw_df = spark.readStream.load(**options)
        if self.start == "newest":
            modified_at = F.col("_metadata.file_modification_time")
            raw_df = raw_df.filter(
                modified_at >= _get_or_create_start_time(spark, checkpoint_dir)
            )
        df = self.shape(raw_df)
        return repartition_small_input(df, self.address) if is_single_file else df


def _get_or_create_start_time(spark: SparkSession, checkpoint_dir: str) -> Column:
    """Return the job's first start time, persisted so restarts don't skip files added since."""
    folder = Folder(spark, checkpoint_dir)
    prefix = "first-start-"
    if not folder.find(f"{prefix}*"):
        folder.touch(f"{prefix}{time.time_ns() // 1_000_000}")
    return F.timestamp_millis(
        F.lit(int(folder.find(f"{prefix}*")[0].removeprefix(prefix)))
    )


@dataclass(frozen=True)
class Destination:
    """The producer's sink. ``address`` is a Kafka broker list or a directory."""

    kind: str = KAFKA
    address: str = DEFAULT_BROKERS
    topic: str = DEFAULT_TOPIC

    def __post_init__(self) -> None:
        _validate_choice("destination", self.kind, DESTINATION_KINDS)

    def writer_options(self) -> dict[str, str]:
        """Return the format and options for the Spark writer."""
        if self.kind == KAFKA:
            return {
                "format": "kafka",
                "kafka.bootstrap.servers": self.address,
                "topic": self.topic,
            }
        if self.kind == TOPIC_FOLDER:
            return {"format": "parquet", "path": self.address}
        return {**_TEXT_FILES, "path": self.address}

    def records(self, encoded_df: DataFrame) -> DataFrame:
        """Map the ``payload`` or ``json_line`` column to the schema that the sink expects."""
        if self.kind == KAFKA:
            return encoded_df.select(F.col("payload").alias("value"))
        if self.kind == TOPIC_FOLDER:
            return encoded_df.select(
                F.current_timestamp().alias("broker_time"), "payload"
            )
        return encoded_df.select("json_line")

    def send(self, encoded_df: DataFrame) -> None:
        """Append a batch to the sink."""
        self.records(encoded_df).write.save(mode="append", **self.writer_options())

    def send_stream(
        self,
        encoded_df: DataFrame,
        checkpoint_dir: str,
        trigger: Trigger = EVERY_MINUTE,
    ) -> StreamingQuery:
        """Start a streaming query that appends to the sink."""
        options = self.writer_options()
        writer = self.records(encoded_df).writeStream.format(options.pop("format"))
        return start(writer.options(**options), checkpoint_dir, trigger)

    def as_source(self) -> Source:
        """Return a source that reads this destination from the earliest message."""
        return Source(self.kind, self.address, self.topic, start="oldest")
