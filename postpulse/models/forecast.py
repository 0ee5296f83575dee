"""Forecast a day's hourly post counts per label from the preceding days."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions import aggregates as agg
from postpulse.functions.clock import (
    SECONDS_PER_HOUR,
    ingest_time,
    period_index,
    period_start,
)
from postpulse.functions.expressions import div, null_to_zero
from postpulse.functions.labels import unpivot_label_counts
from postpulse.sources.workspace import checkpoint

_HOURS_PER_DAY = 24


def forecast_last_day(posts: DataFrame) -> DataFrame:
    """Return the ``forecast`` and ``actual`` counts per label and hour for the latest ingest day.

    The forecast averages two estimates from earlier days: the label's median count for that hour,
    and the median total count for that hour times the label's historical share. The second ignores
    daily seasonality in sentiment but is less noisy. Medians are robust to spikes and outages.
    """
    hourly_counts = _hourly_counts(posts)
    target_day = hourly_counts.agg(null_to_zero(F.max("day"))).first()[0]
    is_target_day = F.col("day") == target_day

    def mask_target_day(name: str) -> Column:
        return F.when(~is_target_day, F.col(name))

    hourly_stats = (
        _fill_missing_hours(hourly_counts)
        .select("*", unpivot_label_counts("labeled"))
        .groupBy("clock_hour", "sentiment")
        .agg(
            agg.sum_if(is_target_day, "labeled").alias("actual"),
            F.median(mask_target_day("labeled")).alias("usually_labeled"),
            F.median(mask_target_day("posts")).alias("usually_posted"),
            F.sum(mask_target_day("labeled")).alias("ever_labeled"),
            F.sum(mask_target_day("posts")).alias("ever_posted"),
        )
    )
    by_label = Window.partitionBy("sentiment")
    share = F.try_divide(
        F.sum("ever_labeled").over(by_label), F.sum("ever_posted").over(by_label)
    )
    forecast = (F.col("usually_labeled") + F.col("usually_posted") * share) / 2
    return hourly_stats.select(
        period_start(
            F.col("clock_hour") + target_day * _HOURS_PER_DAY, SECONDS_PER_HOUR
        ).alias("hour_start"),
        "sentiment",
        "actual",
        null_to_zero(forecast).alias("forecast"),
    )


def _hourly_counts(posts: DataFrame) -> DataFrame:
    epoch_hour = period_index(ingest_time("timestamp"), SECONDS_PER_HOUR)
    day = div(epoch_hour, _HOURS_PER_DAY)
    hour_of_day = epoch_hour % _HOURS_PER_DAY
    return checkpoint(
        posts.filter(epoch_hour.isNotNull())
        .groupBy(day.alias("day"), hour_of_day.alias("clock_hour"))
        .agg(agg.count(), *agg.label_counts())
    )


def _fill_missing_hours(hourly_counts: DataFrame) -> DataFrame:
    """Zero-fill the missing hours of each day that has at least one post."""
    all_hours = F.explode(F.sequence(F.lit(0), F.lit(_HOURS_PER_DAY - 1)))
    grid = hourly_counts.select("day").distinct().withColumn("clock_hour", all_hours)
    return grid.join(hourly_counts, grid.columns, "left").fillna(0)
