"""Data collection health: ingest lag, duplicate fetches, collection gaps and late data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions import aggregates as agg
from postpulse.functions.clock import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    micros_between,
    parse_created_at,
    period_index,
    seconds_between,
    utc_day,
)
from postpulse.functions.expressions import div
from postpulse.operators.dedupe import get_first_fetches
from postpulse.operators.frames import union_by_name, compute_once
from postpulse.operators.joins import lookup_join
from postpulse.operators.ordering import with_preceding_aggregates
from postpulse.operators.quantiles import exact_percentiles
from postpulse.sources.workspace import checkpoint, materialize

_LAG_PERCENTILES = {"median_lag": 50, "p95_lag": 95}
_SLOTS_PER_CHUNK = 10_000
_OFFSETS_PER_CHUNK = 2**16


def compute_ingest_lag(search_results: DataFrame) -> DataFrame:
    """Compute the exact median, p95 and maximum ingest lag in seconds per day of first fetch."""
    lags = materialize(
        get_first_fetches(search_results, ["created_at", "fetched_at"]).select(
            utc_day("fetched_at").alias("day"),
            micros_between("created_at", "fetched_at").alias("value"),
        )
    )
    lag = F.col("value")
    counts = lags.groupBy("day").agg(
        agg.count(),
        F.count_if(lag.isNull()).alias("undated"),
        F.count_if(lag < 0).alias("future_dated"),
        F.count_if(lag > SECONDS_PER_HOUR * MICROS_PER_SECOND).alias("over_an_hour"),
        (F.max(F.when(lag >= 0, lag)) / MICROS_PER_SECOND).alias("max_lag"),
    )
    percents = list(_LAG_PERCENTILES.values())
    percentiles = (
        exact_percentiles(lags.filter(lag >= 0), ["day"], percents)
        .groupBy("day")
        .pivot("percent", percents)
        .agg(F.max(lag) / MICROS_PER_SECOND)
        .toDF("day", *_LAG_PERCENTILES)
    )
    columns = [*counts.drop("max_lag").columns, *_LAG_PERCENTILES, "max_lag"]
    return counts.join(percentiles, "day", "left").select(columns)


def compute_polling_overlap(search_results: DataFrame) -> DataFrame:
    """Measure how often and for how long posts were refetched, per day of first fetch."""
    posts = search_results.groupBy("post_id").agg(
        agg.count("fetches"),
        utc_day(F.min("fetched_at")).alias("day"),
        seconds_between(F.min("fetched_at"), F.max("fetched_at")).alias("span"),
    )
    is_repeated = F.col("fetches") > 1
    return posts.groupBy("day").agg(
        agg.count(),
        *agg.sum_columns("fetches"),
        F.count_if(is_repeated).alias("repeated_posts"),
        F.max("fetches").alias("most_fetches"),
        (1 - F.count("*") / F.sum("fetches")).alias("wasted_share"),
        F.avg(F.when(is_repeated, F.col("span"))).alias("avg_repeat_seconds"),
    )


def find_collection_gaps(
    search_results: DataFrame, threshold_seconds: int = 10 * SECONDS_PER_MINUTE
) -> DataFrame:
    """Find gaps between fetches and count the posts created in each that were fetched later."""
    gaps = checkpoint(_find_fetch_gaps(search_results, threshold_seconds))
    gap_hours = F.sequence(
        period_index("gap_start", SECONDS_PER_HOUR),
        period_index("gap_end", SECONDS_PER_HOUR),
    )
    posts = search_results.withColumn(
        "hour", period_index("created_at", SECONDS_PER_HOUR)
    )
    recovered = lookup_join(
        posts, gaps.withColumn("hour", F.explode(gap_hours)), ["hour"]
    ).filter(
        "gap_start < created_at AND created_at < gap_end AND fetched_at >= gap_end"
    )
    return (
        union_by_name(gaps, recovered)
        .groupBy("gap_start", "gap_end")
        .agg(
            seconds_between("gap_start", "gap_end").alias("gap_seconds"),
            agg.distinct("post_id", "recovered_posts"),
        )
    )


def _find_fetch_gaps(search_results: DataFrame, threshold_seconds: int) -> DataFrame:
    """Find gaps longer than ``threshold_seconds`` between consecutive fetches.

    Fetches are bucketed into slots as long as the threshold. No such gap fits within one slot,
    so only the first and last fetch of each slot need to be ordered.
    """
    slots = search_results.groupBy(
        period_index("fetched_at", threshold_seconds).alias("slot")
    ).agg(F.min("fetched_at").alias("gap_end"), F.max("fetched_at").alias("last_fetch"))
    intervals = with_preceding_aggregates(
        checkpoint(slots),
        keys=[],
        order=["slot"],
        chunk=div("slot", _SLOTS_PER_CHUNK),
        maxima={"gap_start": "last_fetch"},
    )
    is_gap = (
        micros_between("gap_start", "gap_end") > threshold_seconds * MICROS_PER_SECOND
    )
    return intervals.filter(is_gap).select("gap_start", "gap_end")


def compute_lateness_profile(
    messages: DataFrame,
    watermark_delays_minutes: Sequence[int] = (1, 10, 60, 360, 1440),
) -> DataFrame:
    """Count the decoded messages that each watermark delay would drop, per partition.

    Lateness is measured against the maximum event time at earlier offsets. Messages with an
    event time after their broker time are excluded, since their clocks are unreliable.
    """
    parsed = compute_once(messages, "event_time", parse_created_at("created_at"))
    valid_messages = parsed.filter("event_time <= broker_time")
    with_lateness = with_preceding_aggregates(
        materialize(valid_messages.select("partition_no", "msg_offset", "event_time")),
        keys=["partition_no"],
        order=["msg_offset"],
        chunk=div("msg_offset", _OFFSETS_PER_CHUNK),
        maxima={"newest_seen": "event_time"},
    ).withColumn("lateness", micros_between("event_time", "newest_seen"))

    def build_watermark_stats(minutes: int) -> Column:
        late_count = F.count_if(
            F.col("lateness") > minutes * SECONDS_PER_MINUTE * MICROS_PER_SECOND
        )
        delay = F.lit(minutes).alias("allowance_minutes")
        return F.struct(delay, agg.count("messages"), late_count.alias("too_late"))

    return (
        with_lateness.groupBy("partition_no")
        .agg(
            F.array(*map(build_watermark_stats, watermark_delays_minutes)).alias(
                "trials"
            )
        )
        .select("partition_no", F.inline("trials"))
        .withColumn("too_late_share", F.col("too_late") / F.col("messages"))
    )
