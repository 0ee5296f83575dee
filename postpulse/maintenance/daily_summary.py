"""An incrementally updated daily sentiment summary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions import aggregates as agg
from postpulse.functions.clock import SECONDS_PER_DAY, period_index, utc_day
from postpulse.operators.frames import filter_dated_posts
from postpulse.schemas import column_names
from postpulse.sources.versions import VersionedTable

_TOTALS_FIELDS = (
    "posts BIGINT, late_posts BIGINT, polarity_sum DOUBLE, polarity_count BIGINT"
)


class DailySummaryTable:
    """Post counts and mean polarity per event date and sentiment.

    Stores sums rather than means, so a late-arriving post updates its event date without
    rereading earlier loads.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(
            spark, path, f"day DATE, sentiment STRING, {_TOTALS_FIELDS}"
        )

    def merge(self, posts: DataFrame, load_number: int) -> bool:
        """Merge a load and return whether it was new.

        Load numbers must increase; retries of a committed load are skipped.
        """
        if load_number < self._table.next_version():
            if not self._table.has(load_number):
                raise ValueError(
                    f"load {load_number} comes after a load with a higher number"
                )
            return False
        is_late = (
            F.col("timestamp")
            >= (period_index("event_time", SECONDS_PER_DAY) + 1) * SECONDS_PER_DAY
        )
        merged = (
            filter_dated_posts(posts)
            .groupBy(utc_day("event_time").alias("day"), "sentiment")
            .agg(
                agg.count(),
                F.count_if(is_late).alias("late_posts"),
                *agg.partial_mean_aggs("polarity"),
            )
            .unionByName(self._table.snapshot())
            .groupBy("day", "sentiment")
            .agg(*agg.sum_columns(*column_names(_TOTALS_FIELDS)))
        )
        return self._table.write(merged, load_number)

    def read(self) -> DataFrame:
        """Return the summary. ``late_posts`` counts posts ingested after their event date."""
        avg_polarity = F.try_divide("polarity_sum", "polarity_count").alias(
            "avg_polarity"
        )
        return self._table.snapshot().select(
            "day", "sentiment", "posts", "late_posts", avg_polarity
        )
