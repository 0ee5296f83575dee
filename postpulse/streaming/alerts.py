"""Hourly alerts for tracked topics with mostly negative sentiment."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions import aggregates as agg
from postpulse.functions.clock import SECONDS_PER_HOUR, MICROS_PER_SECOND, utc_hour
from postpulse.functions.labels import NEGATIVE
from postpulse.operators.frames import union_by_name
from postpulse.operators.scoring import Lexicon, score
from postpulse.operators.search import TopicRules, explode_topics
from postpulse.session import ARRIVAL_DISORDER
from postpulse.sources.workspace import cached
from postpulse.streaming.live import PublishingJob
from postpulse.streaming.repeats import MessageDeduplicator

_COUNTS_SCHEMA = "topic STRING, hour_start TIMESTAMP, posts BIGINT, negative BIGINT"
_HOURLY_SCHEMA = f"{_COUNTS_SCHEMA}, worst_polarity DOUBLE, is_over BOOLEAN"
_ALERT_SCHEMA = f"{_COUNTS_SCHEMA}, negative_share DOUBLE, worst_polarity DOUBLE"


class NegativeAlerts(PublishingJob):
    """Counts decoded messages by topic and arrival hour, and evaluates each window when it closes.

    Messages are deduplicated first, so one negative post fetched repeatedly cannot raise an alert.
    Only open windows are kept as state between batches. A late message for a closed window still
    counts toward its totals but raises no alert.
    """

    minds_order = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lexicon: Lexicon,
        rules: TopicRules,
        min_negative_posts: int = 3,
    ):
        super().__init__(spark, folder)
        self._lexicon = lexicon
        self._rules = rules
        self._least_negative = min_negative_posts
        self._repeats = MessageDeduplicator(spark, self.folder)
        self._hours = self.table("hours", _HOURLY_SCHEMA)
        self._alerts = self.table("alerts", _ALERT_SCHEMA)

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            matched_df = self._rules.matching(self._repeats.passing(batch_df, batch_id))
            counts_df = explode_topics(score(matched_df, self._lexicon)).select(
                "topic",
                utc_hour("broker_time").alias("hour_start"),
                F.lit(1).alias("posts"),
                (F.col("sentiment") == NEGATIVE).cast("int").alias("negative"),
                F.col("polarity").alias("worst_polarity"),
            )
            hourly_df = _aggregate_hourly_totals(
                counts_df, self._open_hours(batch_id - 1)
            )
            self._hours.write(
                hourly_df.withColumn("is_over", self._is_over(batch_id)), batch_id
            )
        closed_df = (
            self._hours.snapshot(batch_id)
            .filter("is_over")
            .filter(~self._is_over(batch_id - 1))
        )
        self._alerts.write(self._judge(closed_df).filter("is_alert"), batch_id)

    def read(self) -> DataFrame:
        """Return totals and alert status by topic and hour. Open windows have partial results."""
        latest = self._hours.newest()
        closed_df = self._hours.appended("version").filter(
            f"is_over AND version <= {latest}"
        )
        return self._judge(
            _aggregate_hourly_totals(closed_df, self._open_hours(latest))
        )

    def read_alerts(self) -> DataFrame:
        """Return the alerts raised so far, one per topic and closed window that met the criteria."""
        return self._alerts.appended()

    def _open_hours(self, batch_id: int) -> DataFrame:
        return self._hours.snapshot(batch_id).filter("NOT is_over")

    def _judge(self, hourly_df: DataFrame) -> DataFrame:
        negative = F.col("negative")
        posts = F.col("posts")
        return hourly_df.select(
            "topic",
            "hour_start",
            posts,
            negative,
            (negative / posts).alias("negative_share"),
            "worst_polarity",
            ((negative >= self._least_negative) & (2 * negative > posts)).alias(
                "is_alert"
            ),
        )

    def _is_over(self, batch_id: int) -> Column:
        """Return whether a row's hourly window is closed as of ``batch_id``.

        A window closes once the high watermark reaches its end plus the allowed lateness.
        """
        delay_micros = (
            SECONDS_PER_HOUR + ARRIVAL_DISORDER.of(self.spark)
        ) * MICROS_PER_SECOND
        return (
            F.unix_micros("hour_start")
            <= self._repeats.seen.clock(batch_id) - delay_micros
        )


def _aggregate_hourly_totals(*dfs: DataFrame) -> DataFrame:
    min_polarity = F.min("worst_polarity").alias("worst_polarity")
    return (
        union_by_name(*dfs)
        .groupBy("topic", "hour_start")
        .agg(*agg.sum_columns("posts", "negative"), min_polarity)
    )
