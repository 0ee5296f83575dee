"""Attribution of spikes in Negative posts to hashtags, mentions and link hosts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions import aggregates as agg
from postpulse.functions.clock import SECONDS_PER_HOUR, period_index, period_start
from postpulse.functions.labels import NEGATIVE
from postpulse.operators.frames import filter_dated_posts
from postpulse.operators.joins import lookup_join
from postpulse.operators.ordering import number_rows
from postpulse.reports.entities import entities_by_kind
from postpulse.reports.trends import detect_negative_spikes
from postpulse.sources.workspace import checkpoint, materialize

_INCIDENT_COLUMNS = ("started_at", "ended_at", "incident_posts", "incident_negative")


def explain_spikes(posts: DataFrame, baseline_hours: int = 24) -> DataFrame:
    """Merge consecutive spike hours into incidents and break down their Negative posts by entity.

    ``expected_negative`` is an entity's expected count at its rate in the baseline hours before
    the incident. Posts without any hashtag, mention or link are grouped under the kind ``none``.
    """
    is_negative = F.col("sentiment") == NEGATIVE
    entities = F.when(is_negative, _distinct_entities()).alias("entities")
    posts = materialize(
        filter_dated_posts(posts).select(
            "event_time", "sentiment", "polarity", entities
        )
    )
    hourly_counts = (
        posts.filter(is_negative)
        .select(
            period_index("event_time", SECONDS_PER_HOUR).alias("hour"),
            F.inline_outer("entities"),
        )
        .fillna({"kind": "none", "entity": ""})
        .groupBy("hour", "kind", "entity")
        .agg(agg.count("negative"))
    )
    in_incident = F.col("is_inside")
    baseline_rate = agg.sum_if(~in_incident, "negative") / F.max("earlier_posts")
    return (
        lookup_join(
            hourly_counts, _explode_incident_hours(posts, baseline_hours), ["hour"]
        )
        .groupBy(*_INCIDENT_COLUMNS, "kind", "entity")
        .agg(
            agg.sum_if(in_incident, "negative").alias("negative"),
            (baseline_rate * F.col("incident_posts")).alias("expected_negative"),
        )
        .filter("negative > 0")
        .withColumn("excess_negative", F.col("negative") - F.col("expected_negative"))
    )


def _distinct_entities() -> Column:
    def to_entity_structs(group: Column) -> Column:
        kind = group.kind.alias("kind")
        entities = F.array_distinct(group.found)
        return F.transform(
            entities, lambda entity: F.struct(kind, entity.alias("entity"))
        )

    return F.flatten(F.transform(entities_by_kind("text"), to_entity_structs))


def _explode_incident_hours(posts: DataFrame, baseline_hours: int) -> DataFrame:
    """Return one row per incident and ``hour``, including baseline hours, with incident totals."""
    hour = period_index("hour_start", SECONDS_PER_HOUR).alias("hour")
    hourly_stats = checkpoint(
        detect_negative_spikes(posts, baseline_hours).select(hour, "*")
    )
    # Gaps and islands: hour minus row number is constant within a run of consecutive hours.
    runs = number_rows(hourly_stats.filter("is_spike"), ["hour"]).groupBy(
        F.col("hour") - F.col("position")
    )
    first = F.col("first")
    last = F.col("last")
    in_incident = F.col("is_inside")

    def explode_hours(incidents: DataFrame) -> DataFrame:
        exploded = incidents.withColumn(
            "hour", F.explode(F.sequence(first - baseline_hours, last))
        )
        return exploded.withColumn("is_inside", F.col("hour") >= first)

    incident_hours = explode_hours(
        runs.agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
    )
    incidents = (
        incident_hours.join(hourly_stats, "hour")
        .groupBy(first, last)
        .agg(
            period_start(first, SECONDS_PER_HOUR).alias("started_at"),
            period_start(last + 1, SECONDS_PER_HOUR).alias("ended_at"),
            agg.sum_if(in_incident, "posts").alias("incident_posts"),
            agg.sum_if(in_incident, "negative").alias("incident_negative"),
            agg.sum_if(~in_incident, "posts").alias("earlier_posts"),
        )
    )
    return checkpoint(explode_hours(incidents))
