"""Dashboard views: summary metrics, label distributions and the feed of latest posts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions import aggregates as agg
from postpulse.functions.clock import (
    SECONDS_PER_HOUR,
    format_created_at,
    ingest_time,
    period_index,
    period_start,
    utc_hour,
)
from postpulse.functions.expressions import div, null_to_zero
from postpulse.functions.labels import LABELS, dominant_sentiment
from postpulse.operators.frames import filter_dated_posts
from postpulse.operators.ordering import (
    descending,
    number_rows,
    ranked_top_n,
    top_n_per_group,
    with_preceding_aggregates,
)
from postpulse.schemas import SCORE_COLUMNS
from postpulse.sources.scored import read_recent, read_scored
from postpulse.sources.workspace import checkpoint

# Number of latest posts that each dashboard view covers.
METRICS_POSTS = 1_000
LATEST_POSTS = 100
FEED_POSTS = 20

# Posts are ordered by ingest time. The other columns break ties to make the order deterministic.
NEWEST_FIRST = (
    "timestamp",
    "id",
    "text",
    "created_at",
    "author_id",
    "lang",
    "polarity",
    "subjectivity",
)

_MEAN_DECIMALS = 3
_FEED_DECIMALS = 2
_HOURS_PER_CHUNK = 24 * 365


@dataclass(frozen=True)
class StoredDashboard:
    """Dashboard views over the table at ``path``. Each view reads only the history it needs."""

    spark: SparkSession
    path: str

    def newest(self, limit: int = LATEST_POSTS) -> DataFrame:
        """Return the latest posts; see ``latest``."""
        return latest(read_recent(self.spark, self.path, limit), limit)

    def metrics(self, limit: int = METRICS_POSTS) -> DataFrame:
        """Return metrics for the latest posts; see ``compute_recent_metrics``."""
        return compute_recent_metrics(read_recent(self.spark, self.path, limit), limit)

    def feed(self, limit: int = FEED_POSTS) -> DataFrame:
        """Return the latest posts formatted for the feed; see ``feed_view``."""
        return feed(read_recent(self.spark, self.path, limit), limit)

    def shares(self, limit: int = METRICS_POSTS) -> DataFrame:
        """Return the label distribution of the latest posts; see ``build_label_chart``."""
        return build_label_chart(self.newest(limit))

    def trend(self) -> DataFrame:
        """Return the label distribution per event-time hour; see ``build_label_chart``."""
        posts = filter_dated_posts(read_scored(self.spark, self.path))
        return build_label_chart(
            posts.withColumn("hour_start", utc_hour("event_time")), ["hour_start"]
        )


def compute_label_statistics(posts: DataFrame) -> DataFrame:
    """Compute the count and mean scores of each label present. Supports streaming DataFrames."""
    return posts.groupBy("sentiment").agg(agg.count("count"), *agg.mean_scores())


def monitor_view(posts: DataFrame) -> DataFrame:
    """Select the text and score columns for monitoring the stream."""
    return posts.select("text", *SCORE_COLUMNS)


def latest(posts: DataFrame, limit: int = LATEST_POSTS) -> DataFrame:
    """Return the latest posts, newest first, with their rank in ``position``."""
    sort_columns = [name for name in NEWEST_FIRST if name in posts.columns]
    return ranked_top_n(posts, descending(sort_columns), limit)


def metrics(
    posts: DataFrame, keys: Sequence[str] = (), more: Sequence[Column] = ()
) -> DataFrame:
    """Compute the post count, mean scores, label counts and dominant label.

    ``more`` holds additional aggregates. Without ``keys``, empty input yields zeros and ``N/A``.
    """
    totals = posts.groupBy(*keys).agg(
        agg.count("total_posts"), *agg.mean_scores(), *agg.label_counts(), *more
    )
    return totals.fillna(0, ["avg_polarity", "avg_subjectivity"]).select(
        "*", dominant_sentiment()
    )


def compute_recent_metrics(
    posts: DataFrame, limit: int | None = METRICS_POSTS
) -> DataFrame:
    """Compute metrics for the latest posts (all if ``limit`` is None), adding rounded means."""
    rounded_means = {
        f"{score}_shown": F.round(f"avg_{score}", _MEAN_DECIMALS)
        for score in ("polarity", "subjectivity")
    }
    return metrics(posts if limit is None else latest(posts, limit)).withColumns(
        rounded_means
    )


def as_document(flat_metrics: DataFrame) -> DataFrame:
    """Convert flat metrics to the nested JSON schema that a dashboard page expects."""
    distribution = F.struct(*(F.col(label.lower()).alias(label) for label in LABELS))
    return flat_metrics.select(
        "total_posts",
        "avg_polarity",
        "avg_subjectivity",
        distribution.alias("sentiment_distribution"),
        "dominant_sentiment",
    )


def feed(posts: DataFrame, limit: int = FEED_POSTS) -> DataFrame:
    """Return the latest posts formatted for the feed; see ``feed_view``."""
    return feed_view(latest(posts, limit))


def feed_view(ranked_posts: DataFrame) -> DataFrame:
    """Format ranked posts for the feed, with the creation time as a string in ``timestamp``.

    Falls back to the current time only if the input has no ``created_at`` column.
    """
    has_created_at = "created_at" in ranked_posts.columns
    created_at = (
        F.col("created_at")
        if has_created_at
        else format_created_at(F.current_timestamp())
    )
    return ranked_posts.select(
        "position",
        "text",
        *SCORE_COLUMNS,
        F.round("polarity", _FEED_DECIMALS).alias("polarity_shown"),
        created_at.alias("timestamp"),
    )


def compute_label_shares(recent_posts: DataFrame, all_posts: DataFrame) -> DataFrame:
    """Compute each label's count and percentage among recent posts and among all posts."""
    recent = recent_posts.select("sentiment", F.lit("recent").alias("scope"))
    scoped = recent.union(all_posts.select("sentiment", F.lit("all")))

    def build_label_row(position: int, label: str) -> Column:
        fields = [F.lit(label).alias("sentiment"), F.lit(position).alias("position")]
        for scope in ("recent", "all"):
            in_scope = F.col("scope") == scope
            label_count = F.count_if(in_scope & (F.col("sentiment") == label))
            percent = null_to_zero(
                F.try_divide(100.0 * label_count, F.count_if(in_scope))
            )
            fields += [
                label_count.alias(f"{scope}_posts"),
                percent.alias(f"{scope}_percent"),
            ]
        return F.struct(*fields)

    per_label = F.array(
        *(build_label_row(*item) for item in enumerate(LABELS, start=1))
    )
    return scoped.agg(per_label.alias("labels")).select(F.inline("labels"))


def build_label_chart(posts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the post count, mean polarity and percentage for all three labels in each group."""

    def build_label_row(label: str) -> Column:
        has_label = F.col("sentiment") == label
        return F.struct(
            F.lit(label).alias("sentiment"),
            F.count_if(has_label).alias("posts"),
            F.avg(F.when(has_label, F.col("polarity"))).alias("avg_polarity"),
            null_to_zero(
                F.try_divide(100.0 * F.count_if(has_label), F.count("*"))
            ).alias("percent"),
        )

    groups = posts.groupBy(*keys).agg(
        F.array(*map(build_label_row, LABELS)).alias("slices")
    )
    return groups.select(*keys, F.inline("slices"))


def feed_with_metrics(ranked_posts: DataFrame, limit: int = FEED_POSTS) -> DataFrame:
    """Return the top ``limit`` ranked posts, each with metrics computed over the whole input."""
    post = F.struct("position", "text", "created_at", *SCORE_COLUMNS)
    top_posts = F.sort_array(
        F.collect_list(F.when(F.col("position") <= limit, post))
    ).alias("shown")
    return (
        metrics(ranked_posts, more=[top_posts])
        .select(F.inline("shown"), "*")
        .drop("shown")
    )


def paginate_history(posts: DataFrame, page_size: int = FEED_POSTS) -> DataFrame:
    """Assign every post a ``position`` and a ``page`` number, newest first."""
    page = div(F.col("position") - 1, page_size) + 1
    numbered = number_rows(posts, descending(NEWEST_FIRST))
    return numbered.select("position", page.alias("page"), *posts.columns)


def metrics_by_hour(posts: DataFrame, limit: int = METRICS_POSTS) -> DataFrame:
    """Compute metrics for the latest posts as of the end of each hour with ingested posts.

    Only the latest ``limit`` posts of each hour can appear in a snapshot. These are numbered
    globally, so each snapshot is a contiguous range of row numbers spanning at most two blocks.
    """
    hourly = posts.withColumn(
        "hour", period_index(ingest_time("timestamp"), SECONDS_PER_HOUR)
    )
    ranked = top_n_per_group(
        hourly.dropna(subset="hour"), ["hour"], descending(NEWEST_FIRST), limit
    )
    candidates = checkpoint(ranked.select("hour", "position", *SCORE_COLUMNS))
    hour_offsets = checkpoint(
        with_preceding_aggregates(
            candidates.groupBy("hour").agg(agg.count()),
            keys=[],
            order=[F.desc("hour")],
            chunk=-div("hour", _HOURS_PER_CHUNK),
            sums={"first_number": "posts"},
        )
    )
    numbered = (
        candidates.join(hour_offsets, "hour")
        .selectExpr("first_number + position - 1 AS number", *SCORE_COLUMNS)
        .withColumn("block", div("number", limit))
    )
    first = F.col("first_number")
    last = F.col("first_number") + (limit - 1)
    snapshots = hour_offsets.select(
        period_start(F.col("hour") + 1, SECONDS_PER_HOUR).alias("as_of"),
        first,
        F.explode(F.sequence(div(first, limit), div(last, limit))).alias("block"),
    )
    snapshot_posts = snapshots.join(numbered, "block").filter(
        F.col("number").between(first, last)
    )
    return metrics(snapshot_posts, ["as_of"])
