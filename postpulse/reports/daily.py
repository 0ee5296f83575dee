"""Daily sentiment reports: breakdowns, weighted means and day-over-day decomposition."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions import aggregates as agg
from postpulse.functions.clock import utc_day
from postpulse.functions.labels import COUNT_COLUMNS, NEUTRAL
from postpulse.functions.text import normalize_language_code
from postpulse.operators.frames import filter_dated_posts
from postpulse.operators.ordering import top_n_per_group

_ENGAGEMENT_COLUMNS = ("repost_count", "reply_count", "like_count", "quote_count")


def _with_day(posts: DataFrame) -> DataFrame:
    return filter_dated_posts(posts).withColumn("day", utc_day("event_time"))


def build_day_language_cube(posts: DataFrame) -> DataFrame:
    """Aggregate sentiment by day and language, with subtotals for each and a grand total."""
    # The cube expands its input fourfold, so pre-aggregate by author to keep that input small.
    per_author = (
        _with_day(posts)
        .groupBy("day", normalize_language_code("lang").alias("lang"), "author_id")
        .agg(
            agg.count(),
            *agg.label_counts(),
            *agg.partial_mean_aggs("polarity"),
            *agg.partial_mean_aggs("subjectivity"),
        )
    )
    cube = per_author.cube("day", "lang").agg(
        *agg.sum_columns("posts", *COUNT_COLUMNS),
        agg.authors(),
        agg.merge_partial_means("polarity"),
        agg.merge_partial_means("subjectivity"),
    )
    grouping_level = (
        F.when(F.isnull("day") & F.isnull("lang"), "total")
        .when(F.isnull("day"), "lang")
        .when(F.isnull("lang"), "day")
        .otherwise("day_lang")
    )
    return cube.select(grouping_level.alias("grouping_level"), "*")


def get_extreme_posts(posts: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most positive and most negative posts for each day."""
    non_neutral = _with_day(
        posts.filter(F.isnotnull("id") & (F.col("sentiment") != NEUTRAL))
    )
    candidates = non_neutral.select(
        "day", "sentiment", "id", "text", "polarity", "subjectivity"
    )
    sort_order = [F.abs("polarity").desc(), F.desc("subjectivity"), "id"]
    return top_n_per_group(candidates, ["day", "sentiment"], sort_order, limit)


def compute_repeat_bias(deliveries: DataFrame, posts: DataFrame) -> DataFrame:
    """Compare daily mean polarity with equal weight per delivery, per post and per author."""

    def null_if_unknown_author(column: str) -> Column:
        return F.when(F.isnotnull("author_id"), F.col(column))

    by_delivery = (
        _with_day(deliveries)
        .groupBy("day")
        .agg(agg.count("deliveries"), F.avg("polarity").alias("avg_by_delivery"))
    )
    by_post = (
        _with_day(posts)
        .groupBy("day", "author_id")
        .agg(agg.count(), agg.mean("polarity"), *agg.partial_mean_aggs("polarity"))
        .groupBy("day")
        .agg(
            *agg.sum_columns("posts"),
            F.count("author_id").alias("authors"),
            F.max(null_if_unknown_author("posts")).alias("busiest_author_posts"),
            agg.merge_partial_means("polarity", "avg_by_post"),
            F.avg(null_if_unknown_author("avg_polarity")).alias("avg_by_author"),
        )
    )
    count_columns = ["posts", "authors", "busiest_author_posts"]
    return (
        by_delivery.join(by_post, "day", "left")
        .fillna(0, count_columns)
        .select(
            "day",
            "deliveries",
            *count_columns,
            "avg_by_delivery",
            "avg_by_post",
            "avg_by_author",
        )
    )


def compute_weighted_polarity(
    fetched_posts: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Compute daily mean polarity: unweighted, reaction-weighted and follower-weighted."""
    reactions = sum(
        F.greatest(f"public_metrics.{name}", F.lit(0)) for name in _ENGAGEMENT_COLUMNS
    )
    # Pre-aggregate to one row per author and day so that prolific authors do not skew the join.
    per_author = (
        fetched_posts.filter("created_at IS NOT NULL")
        .groupBy(utc_day("created_at").alias("day"), "author_id")
        .agg(
            agg.count(),
            *agg.partial_mean_aggs("polarity"),
            F.sum(reactions).alias("reactions"),
            F.sum(reactions * F.col("polarity")).alias("reacted_polarity"),
        )
    )
    followers = F.greatest("followers_count", F.lit(0.0))
    weighted_sum, total_weight = (
        F.sum(followers * F.col(name)) for name in ("polarity_sum", "posts")
    )
    by_reactions = F.try_divide(F.sum("reacted_polarity"), F.sum("reactions"))
    return (
        per_author.join(accounts, "author_id", "left")
        .groupBy("day")
        .agg(
            *agg.sum_columns("posts", "reactions"),
            agg.merge_partial_means("polarity"),
            by_reactions.alias("polarity_by_reactions"),
            F.try_divide(weighted_sum, total_weight).alias("polarity_by_audience"),
        )
    )


def shift_by_language(posts: DataFrame) -> DataFrame:
    """Decompose the day-over-day change in mean polarity into per-language contributions.

    ``mood_effect`` comes from a change in a language's mean polarity, ``mix_effect`` from a change
    in its share of posts (Kitagawa, JASA 1955). Summed over a day's languages, the two equal the
    total change. A day is excluded if the previous day has no posts.
    """
    share = F.col("posts") / F.sum("posts").over(Window.partitionBy("day"))
    is_current_day = F.col("lag") == 0
    is_previous_day = F.col("lag") == 1
    day_over_day = (
        _with_day(posts.filter("polarity IS NOT NULL"))
        .groupBy("day", normalize_language_code("lang").alias("lang"))
        .agg(agg.count(), agg.mean("polarity"))
        .withColumn("share", share)
        .withColumn("lag", F.explode(F.lit([0, 1])))
        .groupBy(F.date_add("day", "lag").alias("day"), "lang")
        .agg(
            agg.sum_if(is_current_day, "share").alias("share"),
            agg.sum_if(is_previous_day, "share").alias("previous_share"),
            F.max(F.when(is_current_day, F.col("avg_polarity"))).alias("avg_polarity"),
            F.max(F.when(is_previous_day, F.col("avg_polarity"))).alias(
                "previous_polarity"
            ),
        )
    )
    shares = F.col("share"), F.col("previous_share")
    # If a language is missing on one of the two days, treat its polarity as unchanged.
    polarity = F.coalesce("avg_polarity", "previous_polarity")
    previous_polarity = F.coalesce("previous_polarity", "avg_polarity")
    has_both_days = (
        F.least(*(F.max(col).over(Window.partitionBy("day")) for col in shares)) > 0
    )
    return (
        day_over_day.withColumn("has_both_days", has_both_days)
        .filter("has_both_days")
        .drop("has_both_days")
        .withColumn(
            "mood_effect", (polarity - previous_polarity) * (shares[0] + shares[1]) / 2
        )
        .withColumn(
            "mix_effect", (shares[0] - shares[1]) * (polarity + previous_polarity) / 2
        )
    )
