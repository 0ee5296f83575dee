"""Retention for old posts: delete the rows but keep their aggregates."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.functions import aggregates as agg
from postpulse.functions.clock import utc_hour
from postpulse.functions.expressions import null_to_zero
from postpulse.operators.frames import union_by_name
from postpulse.sources.scored import with_ingest_date
from postpulse.sources.versions import PartitionOverwriteTable

_POST_FIELDS = f"{schemas.POST}, {schemas.SCORES}, event_time TIMESTAMP"
_SUMMARY_FIELDS = """
    hour_start TIMESTAMP, expired_rows BIGINT, polarity_sum DOUBLE, polarity_count BIGINT,
    subjectivity_sum DOUBLE, subjectivity_count BIGINT"""
_PARTITION_COLUMNS = ["ingest_date", "kind"]
_POSTS, _SUMMARY = "posts", "summary"


class RetainedPostsTable:
    """A table partitioned by ingest date, where each date holds ``posts``, a ``summary`` or both.

    Expiration rewrites only the partitions that still have posts before the cutoff. They are
    overwritten with the new summary and the remaining posts in one atomic commit, so retrying a
    failed run neither loses nor double-counts rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{_POST_FIELDS}, {_SUMMARY_FIELDS}, ingest_date DATE, kind STRING"
        self._table = PartitionOverwriteTable(spark, path, schema, "ingest_date")

    def fill(self, posts: DataFrame) -> None:
        """Load the output of ``prepare_for_analysis``. No-op if the table was already loaded."""
        self._write(0, with_ingest_date(posts).withColumn("kind", F.lit(_POSTS)))

    def expire(self, cutoff: datetime) -> list[str]:
        """Replace posts ingested before ``cutoff`` (UTC if naive) with totals per hour and label.

        Posts with a null ingest time never expire. Superseded files are deleted if this instance
        wrote them. Those from earlier runs are no longer read, and their directories are returned.
        """
        cutoff = cutoff.replace(tzinfo=cutoff.tzinfo or timezone.utc).astimezone(
            timezone.utc
        )
        stored = self._stored()
        is_expired = F.col("timestamp") < cutoff.timestamp()
        expired = stored.filter(
            (F.col("ingest_date") <= cutoff.date()) & _is_kind(_POSTS) & is_expired
        )
        if dates := expired.agg(F.collect_set("ingest_date")).first()[0]:
            summary = _aggregate_totals(expired, "expired_rows", "ingest_date")
            retained = stored.filter(
                F.col("ingest_date").isin(dates) & (_is_kind(_SUMMARY) | ~is_expired)
            )
            version = self._table.next_version()
            self._write(version, retained, summary.withColumn("kind", F.lit(_SUMMARY)))
        return self._table.leftovers()

    def posts(self) -> DataFrame:
        """Return the posts that have not expired."""
        return (
            self._stored()
            .filter(_is_kind(_POSTS))
            .select(schemas.column_names(_POST_FIELDS))
        )

    def history(self) -> DataFrame:
        """Return retained and expired post counts and mean scores per event hour and label."""
        stored = self._stored()
        return (
            union_by_name(
                _aggregate_totals(stored.filter(_is_kind(_POSTS)), "kept_rows"),
                stored.filter(_is_kind(_SUMMARY)),
            )
            .groupBy("hour_start", "sentiment")
            .agg(
                *(
                    null_to_zero(F.sum(name)).alias(name)
                    for name in ("kept_rows", "expired_rows")
                ),
                agg.merge_partial_means("polarity"),
                agg.merge_partial_means("subjectivity"),
            )
        )

    def _stored(self) -> DataFrame:
        return self._table.partitions("ingest_date")

    def _write(self, version: int, *dfs: DataFrame) -> None:
        combined = union_by_name(self._table.rows_of([]), *dfs).hint(
            "rebalance", *_PARTITION_COLUMNS
        )
        self._table.write(combined, version, partition_by=_PARTITION_COLUMNS)


def _is_kind(kind: str) -> Column:
    return F.col("kind") == kind


def _aggregate_totals(posts: DataFrame, count_name: str, *keys: str) -> DataFrame:
    grouped = posts.groupBy(
        *keys, utc_hour("event_time").alias("hour_start"), "sentiment"
    )
    partial_aggs = *agg.partial_mean_aggs("polarity"), *agg.partial_mean_aggs(
        "subjectivity"
    )
    return grouped.agg(agg.count(count_name), *partial_aggs)
