"""Jobs that build and maintain stored tables."""

from collections.abc import Sequence
from datetime import datetime, timezone
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.functions.clock import (
    SECONDS_PER_DAY,
    period_index,
    period_start,
    utc_day,
)
from postpulse.maintenance.backfill import ScoredPostsTable
from postpulse.maintenance.compaction import CompactedArchive
from postpulse.maintenance.current_posts import CurrentPostsTable
from postpulse.maintenance.daily_summary import DailySummaryTable
from postpulse.maintenance.retention import RetainedPostsTable
from postpulse.operators.codec import decode_lines
from postpulse.operators.frames import union_by_name
from postpulse.operators.scoring import enrich, score
from postpulse.plans.inputs import Inputs
from postpulse.sources.versions import store_and_read
from postpulse.sources.workspace import new_scratch_path

# Batch boundaries for incremental merges, as fractions of the stored history.
_CUTS = (1 / 3, 2 / 3)

DEFAULT_CUTOFF = datetime(2025, 2, 24, tzinfo=timezone.utc)


def combine_scored_sources(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Write scored messages, scored lines and the archive to one table, tagged by ``origin``."""
    inputs = Inputs(spark, data_dir)
    lexicon = inputs.lexicon()
    sources = {
        "topic": enrich(inputs.messages(), lexicon),
        "lines": score(decode_lines(inputs.texts("socket_lines")), lexicon),
        "archive": inputs.archive(),
    }
    tagged_sources = (
        df.withColumn("origin", F.lit(origin)) for origin, df in sources.items()
    )
    combined = union_by_name(*tagged_sources).select(
        "origin", *schemas.column_names(schemas.SCORED_POST)
    )
    return store_and_read(combined, folder or new_scratch_path(spark, "combined"))


def backfill_scored_table(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Backfill daily partitions of scored messages, reprocess the latest, and return a summary."""
    inputs = Inputs(spark, data_dir)
    lexicon = inputs.lexicon()
    message_log = inputs.table("topic_messages")
    table = ScoredPostsTable(spark, folder or new_scratch_path(spark, "scored-days"))
    table.backfill(inputs.texts("topic_messages"), lexicon)
    if latest_day := message_log.agg(utc_day(F.max("broker_time"))).first()[0]:
        table.redo(message_log, lexicon, latest_day)
    return table.summary()


def compact_archive(spark: SparkSession, data_dir: str, folder: str = "") -> DataFrame:
    """Write a verified, compressed copy of the archive by day and return its daily inventory."""
    compacted = CompactedArchive(
        spark, folder or new_scratch_path(spark, "compact"), schemas.ARCHIVED_POST
    )
    compacted.rewrite(Inputs(spark, data_dir).table("post_archive"))
    return compacted.inventory()


def upsert_latest_posts(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Upsert the search results in multi-day batches, keeping the latest row per post.

    The first batch is replayed at the end to simulate a late retry.
    """
    search_results = Inputs(spark, data_dir).table("search_results")
    day_index = period_index("fetched_at", SECONDS_PER_DAY)
    start, end = (
        search_results.agg(F.min(day_index), F.max(day_index) + 1).fillna(0).first()
    )
    boundaries = [
        period_start(F.lit(start + round((end - start) * fraction)), SECONDS_PER_DAY)
        for fraction in _CUTS
    ]
    batches = _split_into_batches(search_results, F.col("fetched_at"), boundaries)

    table = CurrentPostsTable(spark, folder or new_scratch_path(spark, "current-posts"))
    for batch in (*batches, batches[0]):
        table.merge(batch)
    return table.read()


def refresh_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the archive into a daily summary table in batches, ordered by arrival time."""
    archive = Inputs(spark, data_dir).archive()
    boundaries = archive.approxQuantile("timestamp", _CUTS, relativeError=0.01)
    summary = DailySummaryTable(spark, new_scratch_path(spark, "daily-summary"))
    for batch_id, batch in enumerate(
        _split_into_batches(archive, F.col("timestamp"), boundaries)
    ):
        summary.merge(batch, batch_id)
    return summary.read()


def expire_old_posts(
    spark: SparkSession,
    data_dir: str,
    folder: str = "",
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Replace posts stored before ``cutoff`` with aggregates and return the full history."""
    table = RetainedPostsTable(spark, folder or new_scratch_path(spark, "retained"))
    table.fill(Inputs(spark, data_dir).archive())
    table.expire(cutoff)
    return table.history()


def _split_into_batches(
    df: DataFrame, time_col: Column, boundaries: Sequence[object]
) -> list[DataFrame]:
    """Split ``df`` at ascending time boundaries. Rows with a null time go in the last batch."""
    if not boundaries:
        return [df]
    middle_ranges = (
        (time_col >= start) & (time_col < end) for start, end in pairwise(boundaries)
    )
    predicates = (
        time_col < boundaries[0],
        *middle_ranges,
        (time_col >= boundaries[-1]) | time_col.isNull(),
    )
    return [df.filter(predicate) for predicate in predicates]
