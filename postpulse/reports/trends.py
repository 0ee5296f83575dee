"""Hourly sentiment reports for scored posts that have an ``event_time``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions import aggregates as agg
from postpulse.functions.clock import (
    SECONDS_PER_HOUR,
    period_index,
    period_start,
    utc_day,
)
from postpulse.functions.expressions import div
from postpulse.functions.labels import COUNT_COLUMNS
from postpulse.operators.frames import union_by_name, filter_dated_posts
from postpulse.operators.ordering import with_preceding_aggregates
from postpulse.sources.workspace import checkpoint

_HOURS_PER_CHUNK = 24 * 365
_HOUR_TOTALS = ("posts", "polarity_sum", "polarity_count")


def sentiment_trend(
    dated_posts: DataFrame,
    duration: str = "1 hour",
    slide: str | None = None,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute counts and mean scores per ``event_time`` window of a batch or watermarked stream."""
    return (
        dated_posts.groupBy(*keys, F.window("event_time", duration, slide))
        .agg(agg.count(), *agg.label_counts(), *agg.mean_scores())
        .select(
            *keys,
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "posts",
            *COUNT_COLUMNS,
            "avg_polarity",
            "avg_subjectivity",
        )
    )


def sentiment_by_hour_of_week(posts: DataFrame) -> DataFrame:
    """Aggregate sentiment by ``weekday`` (1 = Monday) and ``hour``."""
    weekday = F.weekday(utc_day("event_time")) + 1
    hour = F.pmod(period_index("event_time", SECONDS_PER_HOUR), F.lit(24)).cast("int")
    return (
        filter_dated_posts(posts)
        .groupBy(weekday.alias("weekday"), hour.alias("hour"))
        .agg(*agg.mood())
    )


def build_smoothed_series(posts: DataFrame, span_hours: int = 24) -> DataFrame:
    """Build a gap-filled hourly series with a moving average and running totals."""
    hourly_totals = checkpoint(_aggregate_hourly(posts))
    series = (
        union_by_name(
            _echo(hourly_totals, span_hours - 1), _build_hour_spine(hourly_totals)
        )
        .groupBy("hour")
        .agg(
            F.max("in_calendar").alias("in_calendar"),
            *(agg.sum_if(F.col("lag") == 0, name).alias(name) for name in _HOUR_TOTALS),
            agg.merge_partial_means("polarity", "moving_mean"),
        )
        .filter("in_calendar")
    )
    with_prior_totals = with_preceding_aggregates(
        checkpoint(series),
        keys=[],
        order=["hour"],
        chunk=div("hour", _HOURS_PER_CHUNK),
        sums={f"earlier_{name}": name for name in _HOUR_TOTALS},
    )
    cumulative = {name: F.col(f"earlier_{name}") + F.col(name) for name in _HOUR_TOTALS}
    return with_prior_totals.select(
        period_start("hour", SECONDS_PER_HOUR).alias("hour_start"),
        "posts",
        cumulative["posts"].alias("posts_so_far"),
        F.try_divide("polarity_sum", "polarity_count").alias("avg_polarity"),
        F.col("moving_mean").alias(f"avg_polarity_{span_hours}h"),
        F.try_divide(cumulative["polarity_sum"], cumulative["polarity_count"]).alias(
            "avg_polarity_so_far"
        ),
    )


def detect_negative_spikes(
    posts: DataFrame,
    baseline_hours: int = 24,
    min_posts: int = 10,
    z_threshold: float = 3.0,
) -> DataFrame:
    """Flag spikes in the hourly share of Negative posts with a z-test against preceding hours."""
    is_current = F.col("lag") == 0
    post_count = F.col("posts")
    baseline = F.col("baseline_share")
    prior_share = F.try_divide(
        agg.sum_if(~is_current, "negative"), agg.sum_if(~is_current, "posts")
    )
    standard_error = F.sqrt(baseline * (1 - baseline) / post_count)
    is_spike = (post_count >= min_posts) & (F.col("z_score") > z_threshold)
    return (
        _echo(_aggregate_hourly(posts), baseline_hours)
        .groupBy(period_start("hour", SECONDS_PER_HOUR).alias("hour_start"))
        .agg(
            agg.sum_if(is_current, "posts").alias("posts"),
            agg.sum_if(is_current, "negative").alias("negative"),
            prior_share.alias("baseline_share"),
        )
        .filter(post_count > 0)
        .withColumn(
            "z_score",
            F.try_divide(F.col("negative") / post_count - baseline, standard_error),
        )
        .withColumn("is_spike", F.coalesce(is_spike, F.lit(False)))
    )


def _aggregate_hourly(posts: DataFrame) -> DataFrame:
    by_hour = filter_dated_posts(posts).groupBy(
        period_index("event_time", SECONDS_PER_HOUR).alias("hour")
    )
    return by_hour.agg(
        agg.count(), *agg.label_counts(), *agg.partial_mean_aggs("polarity")
    )


def _echo(hourly_totals: DataFrame, max_lag: int) -> DataFrame:
    """Replicate each row into the next ``max_lag`` hours so a groupBy can compute rolling sums."""
    lagged = hourly_totals.withColumn(
        "lag", F.explode(F.sequence(F.lit(0), F.lit(max_lag)))
    )
    return lagged.withColumn("hour", F.col("hour") + F.col("lag"))


def _build_hour_spine(hourly_totals: DataFrame) -> DataFrame:
    """Generate every hour from the first to the last. One misdated post can add millions."""
    start, end = hourly_totals.agg(F.min("hour"), F.max("hour") + 1).fillna(0).first()
    return hourly_totals.sparkSession.range(start, end).selectExpr(
        "id AS hour", "true AS in_calendar"
    )
