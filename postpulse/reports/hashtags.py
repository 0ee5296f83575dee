"""Hashtag reports: sentiment, trends, co-occurrence and clustering."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions import aggregates as agg
from postpulse.functions.clock import utc_day
from postpulse.functions.entities import explode_hashtags, hashtags
from postpulse.functions.expressions import null_to_zero
from postpulse.functions.labels import dominant_sentiment
from postpulse.operators.frames import union_by_name, filter_dated_posts, explode_pairs
from postpulse.operators.graphs import connected_components
from postpulse.operators.joins import fits_broadcast, lookup_join
from postpulse.operators.ordering import top_n_per_group
from postpulse.sources.workspace import checkpoint

_SET_TOTALS = ("posts", "polarity_sum", "polarity_count")


def sentiment_by_hashtag(posts: DataFrame) -> DataFrame:
    """Aggregate sentiment and count distinct authors by hashtag."""
    return (
        posts.select(explode_hashtags("text"), "author_id", "polarity", "sentiment")
        .groupBy("hashtag")
        .agg(*agg.mood(), agg.authors())
        .select("*", dominant_sentiment())
    )


def find_trending_hashtags(posts: DataFrame, limit: int = 10) -> DataFrame:
    """Return each day's top hashtags by day-over-day growth in post count."""
    previous_day = (
        Window.partitionBy("hashtag").orderBy(F.unix_date("day")).rangeBetween(-1, -1)
    )
    daily_growth = (
        filter_dated_posts(posts)
        .select(
            utc_day("event_time").alias("day"), explode_hashtags("text"), "polarity"
        )
        .groupBy("day", "hashtag")
        .agg(agg.count(), agg.mean("polarity"))
        .withColumn("previous_posts", null_to_zero(F.sum("posts").over(previous_day)))
        .withColumn("growth", (F.col("posts") + 1) / (F.col("previous_posts") + 1))
        .select("day", "hashtag", "posts", "previous_posts", "growth", "avg_polarity")
    )
    return top_n_per_group(
        daily_growth, ["day"], [F.desc("growth"), F.desc("posts"), "hashtag"], limit
    )


def find_hashtag_pairs(posts: DataFrame, min_posts: int = 2) -> DataFrame:
    """Find hashtag pairs that co-occur in at least ``min_posts`` posts, with Jaccard similarity."""
    memberships = _explode_hashtag_sets(posts)
    return _build_pairs(
        memberships, _count_hashtag_uses(memberships), min_posts, least_jaccard=0.0
    )


def cluster_hashtags(
    posts: DataFrame, min_posts: int = 2, least_jaccard: float = 0.1
) -> DataFrame:
    """Cluster all hashtags into connected components, linking pairs that meet both thresholds."""
    memberships = _explode_hashtag_sets(posts)
    tag_counts = _count_hashtag_uses(memberships)
    edges = _build_pairs(memberships, tag_counts, min_posts, least_jaccard)
    components = connected_components(
        edges.selectExpr("hashtag_a AS src", "hashtag_b AS dst")
    )
    assignments = checkpoint(
        tag_counts.join(
            components.withColumnRenamed("id", "hashtag"), "hashtag", "left"
        ).select("hashtag", F.coalesce("component", "hashtag").alias("cluster_name"))
    )
    can_broadcast = fits_broadcast(assignments)
    tag_sets = (
        lookup_join(memberships, assignments, ["hashtag"], small=can_broadcast)
        .drop("hashtag")
        .distinct()
    )
    cluster_stats = (
        union_by_name(assignments, tag_sets)
        .groupBy("cluster_name")
        .agg(
            F.count("hashtag").alias("cluster_size"),
            F.sum("posts").alias("cluster_posts"),
            agg.merge_partial_means("polarity", "cluster_polarity"),
        )
    )
    enriched = lookup_join(
        assignments, cluster_stats, ["cluster_name"], small=can_broadcast
    )
    return enriched.select("hashtag", *cluster_stats.columns)


def _explode_hashtag_sets(posts: DataFrame) -> DataFrame:
    """Explode each distinct hashtag set into one row per hashtag, with the set's post totals.

    Posts with identical hashtags are pre-aggregated, so downstream steps process each set once.
    """
    tags = F.sort_array(F.array_distinct(hashtags("text")))
    tag_sets = posts.groupBy(tags.alias("hashtags")).agg(
        agg.count(), *agg.partial_mean_aggs("polarity")
    )
    sets_with_id = checkpoint(
        tag_sets.withColumn("set_id", F.monotonically_increasing_id())
    )
    return sets_with_id.select(
        "set_id", *_SET_TOTALS, F.explode("hashtags").alias("hashtag")
    )


def _count_hashtag_uses(memberships: DataFrame) -> DataFrame:
    return checkpoint(memberships.groupBy("hashtag").agg(F.sum("posts").alias("uses")))


def _build_pairs(
    memberships: DataFrame, tag_counts: DataFrame, min_posts: int, least_jaccard: float
) -> DataFrame:
    """Build the hashtag pairs that meet the post count and Jaccard thresholds.

    Pairs are generated within each set, so the fan-out is bounded by the length of one post.
    A rare hashtag cannot be in a frequent pair or be similar to a much more frequent hashtag.
    Pruning those early is lossless and avoids a row explosion from posts with made-up hashtags.
    """
    tag_sets = (
        lookup_join(
            memberships, tag_counts.filter(F.col("uses") >= min_posts), ["hashtag"]
        )
        .groupBy("set_id", *_SET_TOTALS)
        .agg(F.sort_array(F.collect_list(F.struct("hashtag", "uses"))).alias("tags"))
    )
    union_size = F.max(F.col("a.uses") + F.col("b.uses")) - F.sum("posts")
    return (
        explode_pairs(tag_sets, "tags", key="set_id")
        .filter(
            F.least("a.uses", "b.uses") / F.greatest("a.uses", "b.uses")
            >= least_jaccard
        )
        .groupBy(
            F.col("a.hashtag").alias("hashtag_a"), F.col("b.hashtag").alias("hashtag_b")
        )
        .agg(
            *agg.sum_columns("posts"),
            agg.merge_partial_means("polarity"),
            (F.sum("posts") / union_size).alias("jaccard"),
        )
        .filter((F.col("posts") >= min_posts) & (F.col("jaccard") >= least_jaccard))
    )
