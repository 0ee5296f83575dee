"""Author sentiment profiles and automated account detection."""

from dataclasses import dataclass
from string import digits

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from postpulse.functions import aggregates as agg
from postpulse.functions.clock import SECONDS_PER_DAY, seconds_between, utc_day
from postpulse.functions.entities import link_hosts
from postpulse.functions.labels import COUNT_COLUMNS, NEUTRAL
from postpulse.functions.text import tokenize
from postpulse.operators.frames import filter_dated_posts
from postpulse.operators.joins import lookup_join
from postpulse.operators.ordering import preceding_rows_window, partition_by_range
from postpulse.sources.workspace import checkpoint


def build_sentiment_profiles(posts: DataFrame) -> DataFrame:
    """Summarize each author's post count, sentiment and flips between Positive and Negative.

    Counting flips requires ordering. To avoid sorting an author's full history in one partition,
    flips are counted within bounded chunks and then across the boundaries of consecutive chunks.
    """
    preceding_chunks = preceding_rows_window(["author_id"], ["range_no"])
    return (
        _aggregate_author_chunks(posts)
        .withColumn(
            "starts_with_flip",
            _is_flip("first_opinion", "last_opinion", preceding_chunks),
        )
        .groupBy("author_id")
        .agg(
            *agg.sum_columns("posts", *COUNT_COLUMNS),
            agg.merge_partial_means("polarity"),
            F.min("first_post").alias("first_post"),
            F.max("last_post").alias("last_post"),
            F.max_by("latest_sentiment", "range_no").alias("latest_sentiment"),
            (F.sum("flips") + F.count_if("starts_with_flip")).alias("mood_flips"),
        )
    )


def _aggregate_author_chunks(posts: DataFrame) -> DataFrame:
    """Range-partition each author's posts into ordered chunks and aggregate each chunk."""
    valid_posts = filter_dated_posts(posts.dropna(subset=["id", "author_id"]))
    keys = ["author_id", "range_no"]
    order_cols = ["event_time", "id"]
    opinion_sort_key = F.when(F.isnotnull("opinion"), F.struct(*order_cols))
    projected_posts = valid_posts.select(
        "author_id", *order_cols, "polarity", "sentiment"
    )
    return (
        partition_by_range(projected_posts, ["author_id", *order_cols])
        .withColumn("opinion", F.nullif("sentiment", F.lit(NEUTRAL)))
        .withColumn(
            "is_flip",
            _is_flip("opinion", "opinion", preceding_rows_window(keys, order_cols)),
        )
        .groupBy(keys)
        .agg(
            agg.count(),
            *agg.label_counts(),
            *agg.partial_mean_aggs("polarity"),
            F.min("event_time").alias("first_post"),
            F.max("event_time").alias("last_post"),
            F.max_by("sentiment", F.struct(*order_cols)).alias("latest_sentiment"),
            F.min_by("opinion", opinion_sort_key).alias("first_opinion"),
            F.max_by("opinion", opinion_sort_key).alias("last_opinion"),
            F.count_if("is_flip").alias("flips"),
        )
    )


def _is_flip(
    current_col: str, previous_col: str, preceding_window: WindowSpec
) -> Column:
    return F.col(current_col) != F.last(previous_col, ignorenulls=True).over(
        preceding_window
    )


@dataclass(frozen=True)
class AutomationThresholds:
    """Thresholds for each automation signal and the number of signals needed to flag an account."""

    posts_per_day: float = 72.0
    times_typical_pace: float = 5.0
    repeated_share: float = 0.5
    link_share: float = 0.5
    least_posts: int = 20
    least_signs: int = 2


DEFAULT_THRESHOLDS = AutomationThresholds()


def flag_automated_authors(
    posts: DataFrame,
    accounts: DataFrame,
    thresholds: AutomationThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Flag likely automated authors based on posting rate, repeated text and link usage.

    ``posts`` must have one row per post. The posting rate is a signal if it reaches an absolute
    threshold or a multiple of the median author's rate; the latter also works when only a small
    sample of posts is collected. Multiple signals are required because human authors can also
    post frequently or share mostly links.
    """
    features = checkpoint(_compute_activity_features(posts))
    median_rate = (
        features.agg(F.percentile_approx("posts_per_day", 0.5)).first()[0] or 0
    )
    limits = {
        "posts_per_day": min(
            thresholds.posts_per_day, thresholds.times_typical_pace * median_rate
        ),
        "repeated_share": thresholds.repeated_share,
        "link_share": thresholds.link_share,
    }
    signal_count = sum(
        (F.col(feature) >= limit).cast("int") for feature, limit in limits.items()
    )
    is_automated = (signal_count >= thresholds.least_signs) & (
        F.col("posts") >= thresholds.least_posts
    )
    account_features = accounts.join(features, "author_id", "right")
    return account_features.withColumns(
        {"signs": signal_count, "is_automated": is_automated}
    )


def _compute_activity_features(posts: DataFrame) -> DataFrame:
    # Strip links, mentions and digits, which vary between posts from the same template.
    template = F.translate(F.array_join(tokenize("text"), " "), digits, "")
    template_key = F.when(F.isnull("text"), F.col("post_id")).otherwise(
        F.xxhash64(template)
    )
    posted_at = F.coalesce("created_at", "fetched_at")
    template_stats = (
        posts.filter("author_id IS NOT NULL")
        .groupBy("author_id", template_key.alias("wording"))
        .agg(
            agg.count(),
            F.count_if(F.size(link_hosts("text")) > 0).alias("with_links"),
            F.min(posted_at).alias("first_post"),
            F.max(posted_at).alias("last_post"),
        )
    )
    total_posts = F.sum("posts")
    active_days = (
        seconds_between(F.min("first_post"), F.max("last_post")) / SECONDS_PER_DAY
    )
    return template_stats.groupBy("author_id").agg(
        total_posts.alias("posts"),
        (total_posts / F.greatest(active_days, F.lit(1))).alias("posts_per_day"),
        (1 - F.count("*") / total_posts).alias("repeated_share"),
        (F.sum("with_links") / total_posts).alias("link_share"),
    )


def sentiment_by_automation(scored_posts: DataFrame, flags: DataFrame) -> DataFrame:
    """Aggregate daily sentiment separately for human and automated accounts."""
    automated = checkpoint(
        flags.filter("is_automated").select("author_id", "is_automated")
    )
    return (
        lookup_join(
            scored_posts.filter("created_at IS NOT NULL"),
            automated,
            ["author_id"],
            "left",
        )
        .fillna({"is_automated": False})
        .groupBy(utc_day("created_at").alias("day"), "is_automated")
        .agg(*agg.mood(), agg.authors())
    )
