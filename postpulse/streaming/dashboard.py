"""Incrementally update the dashboard metrics and feed without rescanning historical data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.operators.frames import union_by_name
from postpulse.operators.ordering import descending, ranked_top_n, top_n
from postpulse.operators.scoring import Lexicon, score
from postpulse.reports.dashboard import FEED_POSTS, METRICS_POSTS, feed_view, metrics
from postpulse.sources.versions import VersionedTable
from postpulse.streaming.live import PublishingJob

_TABLE = "dashboard"
_RECENCY_COLUMNS = ("timestamp", "id", "partition_no", "msg_offset")
_RANKED_POST_SCHEMA = (
    f"position INT, {schemas.POSITION}, {schemas.POST}, {schemas.SCORES}"
)
_SNAPSHOT_SCHEMA = f"""
    total_posts BIGINT, avg_polarity DOUBLE, avg_subjectivity DOUBLE, {schemas.LABEL_COUNTS},
    dominant_sentiment STRING, newest ARRAY<STRUCT<{_RANKED_POST_SCHEMA}>>"""


class DashboardReader:
    """Reads the snapshots published by a ``LiveDashboard``, for pages that poll for updates."""

    def __init__(self, spark: SparkSession, folder: str):
        self._snapshots = VersionedTable(spark, f"{folder}/{_TABLE}", _SNAPSHOT_SCHEMA)

    def metrics(self) -> DataFrame:
        """Return the latest metrics, or zeros and ``N/A`` before the first message."""
        if self._snapshots.next_version() == 0:
            return metrics(self.newest())
        return self._snapshots.snapshot().drop("newest")

    def feed(self, limit: int = FEED_POSTS) -> DataFrame:
        """Return up to ``limit`` feed posts, newest first."""
        return feed_view(top_n(self.newest(), ["position"], limit))

    def newest(self, batch_id: int | None = None) -> DataFrame:
        """Return the posts used for the metrics and feed, optionally as of ``batch_id``."""
        return self._snapshots.snapshot(batch_id).select(F.inline("newest"))


class LiveDashboard(PublishingJob):
    """Publishes the latest ``limit`` decoded messages and their metrics after each batch.

    The overall top N depends only on the previous top N and the current batch, so at most ``limit``
    rows are scored and retained regardless of batch size. Posts and metrics are written in one
    snapshot, so the feed and metrics are always consistent.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lexicon: Lexicon,
        limit: int = METRICS_POSTS,
    ):
        super().__init__(spark, folder)
        self.published = DashboardReader(spark, self.folder)
        self._lexicon = lexicon
        self._limit = limit
        self._snapshots = self.snapshots(_TABLE, _SNAPSHOT_SCHEMA)

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        sort_order = descending(_RECENCY_COLUMNS)
        incoming_df = score(top_n(batch_df, sort_order, self._limit), self._lexicon)
        previous_df = self.published.newest(batch_id - 1).drop("position")
        latest_df = ranked_top_n(
            union_by_name(incoming_df, previous_df), sort_order, self._limit
        )
        posts = F.collect_list(
            F.struct(*schemas.column_names(_RANKED_POST_SCHEMA))
        ).alias("newest")
        self._snapshots.write(metrics(latest_df, more=[posts]), batch_id)

    def read(self) -> DataFrame:
        return self.published.metrics()
