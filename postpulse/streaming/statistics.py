"""Running statistics per sentiment label, accumulated since the job first started."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from postpulse.functions import aggregates as agg
from postpulse.functions.sketches import estimate_distinct
from postpulse.reports.dashboard import compute_label_statistics
from postpulse.session import SHUFFLE_PARTITIONS, session_settings
from postpulse.sources.triggers import EVERY_MINUTE, Trigger
from postpulse.streaming.live import PublishingJob, commit_stateful


class RunningStatistics(PublishingJob):
    """Maintains counts and mean scores for a scored stream. Late posts are never dropped."""

    output_mode = "complete"
    schema = (
        "sentiment STRING, count BIGINT, avg_polarity DOUBLE, avg_subjectivity DOUBLE"
    )

    def __init__(self, spark: SparkSession, folder: str, echo: bool = False):
        super().__init__(spark, folder)
        self._echo = echo
        self._statistics = self.snapshots("statistics", self.schema)

    def start(
        self, stream: DataFrame, trigger: Trigger = EVERY_MINUTE
    ) -> StreamingQuery:
        # Each task emits at most three partial aggregates, so one state store partition is enough.
        with session_settings(self.spark, {SHUFFLE_PARTITIONS: 1}):
            return super().start(stream, trigger)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return compute_label_statistics(stream)

    def publish(self, batch: DataFrame, batch_id: int) -> None:
        commit_stateful(self._statistics.write, batch, batch_id)
        if self._echo:
            self._statistics.snapshot(batch_id).show(truncate=False)

    def read(self) -> DataFrame:
        return self._statistics.snapshot()


class RunningDistinctCounts(RunningStatistics):
    """Counts messages and estimates distinct posts and authors per label, in constant memory."""

    schema = (
        "sentiment STRING, messages BIGINT, approx_posts BIGINT, approx_authors BIGINT"
    )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.groupBy("sentiment").agg(
            agg.count("messages"),
            estimate_distinct("id").alias("approx_posts"),
            estimate_distinct("author_id").alias("approx_authors"),
        )
