"""Sessionize messages by author."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from postpulse import schemas
from postpulse.functions import aggregates as agg
from postpulse.session import session_settings
from postpulse.sources.files import Folder
from postpulse.sources.scored import append_to_table, read_stored
from postpulse.sources.triggers import EVERY_MINUTE, Trigger
from postpulse.streaming.live import LiveJob, with_arrival_watermark

_MERGE_BEFORE_SHUFFLE_CONF = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)

_SESSION_SCHEMA = f"""
    author_id STRING, session_start TIMESTAMP, session_end TIMESTAMP, messages BIGINT,
    {schemas.LABEL_COUNTS}"""
# Each session aggregate stores only its own value in the state store, in declaration order.
_STATE_SCHEMA = f"span STRUCT<start TIMESTAMP, end TIMESTAMP>, {_SESSION_SCHEMA}, polarity_sum DOUBLE"


class AuthorSessions(LiveJob):
    """Groups each author's scored messages into sessions that close after a ``gap`` of inactivity.

    A closed session is appended to a table once and evicted from state. Sessions are merged within
    each partition first, so a continuously active author shuffles only one row per task.
    """

    forgets = True

    def __init__(self, spark: SparkSession, folder: str, gap: str = "30 minutes"):
        super().__init__(spark, folder)
        self._gap = gap
        self._finished = f"{self.folder}/sessions"

    def start(
        self, stream: DataFrame, trigger: Trigger = EVERY_MINUTE
    ) -> StreamingQuery:
        messages = stream.dropna(subset="author_id").withColumn(
            "arrived", F.col("broker_time")
        )
        sessions = (
            with_arrival_watermark(messages)
            .groupBy(F.session_window("broker_time", self._gap), "author_id")
            .agg(
                F.min("arrived").alias("session_start"),
                F.max("arrived").alias("session_end"),
                agg.count("messages"),
                *agg.label_counts(),
                F.sum("polarity").alias("polarity_sum"),
            )
        )
        with session_settings(self.spark, {_MERGE_BEFORE_SHUFFLE_CONF: True}):
            return append_to_table(
                _select_session_output(sessions),
                self._finished,
                self.checkpoint,
                trigger,
            )

    def read(self) -> DataFrame:
        """Return the closed sessions from the table and the open sessions from the state store.

        The table is committed before the state, so a closed session can remain in the state store
        briefly, or after a crash. In that case the closed session takes precedence.
        """
        if not Folder(self.spark, self.checkpoint).find("commits/[0-9]*"):
            return self.read_finished()
        state = self.spark.read.format("statestore").load(self.checkpoint)
        actual_schema = state.schema["value"].dataType
        expected_schema = StructType.fromDDL(_STATE_SCHEMA)
        if _field_types(actual_schema) != _field_types(expected_schema):
            raise RuntimeError(
                f"unknown layout of the session state: {actual_schema.simpleString()}"
            )
        sessions = state.select(
            F.col("value").cast(expected_schema).alias("session")
        ).select("session.*")
        open_sessions = _select_session_output(sessions)
        closed_sessions = self.read_finished()
        is_closed = (open_sessions.author_id == closed_sessions.author_id) & (
            open_sessions.session_start.between(
                closed_sessions.session_start, closed_sessions.session_end
            )
        )
        return closed_sessions.unionByName(
            open_sessions.join(closed_sessions, is_closed, "left_anti")
        )

    def read_finished(self) -> DataFrame:
        """Return only the closed sessions."""
        return read_stored(
            self.spark, self._finished, f"{_SESSION_SCHEMA}, avg_polarity DOUBLE"
        )


def _field_types(struct: StructType) -> list[str]:
    return [field.dataType.simpleString() for field in struct]


def _select_session_output(sessions: DataFrame) -> DataFrame:
    avg_polarity = (F.col("polarity_sum") / F.col("messages")).alias("avg_polarity")
    return sessions.select(*schemas.column_names(_SESSION_SCHEMA), avg_polarity)
