"""Approximate reports that trade a small, known error for bounded memory or less computation."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions import aggregates as agg
from postpulse.functions import sketches
from postpulse.functions.clock import utc_day
from postpulse.functions.entities import explode_hashtags
from postpulse.functions.labels import unpivot_label_counts
from postpulse.operators.frames import filter_dated_posts, coalesce_by_cores
from postpulse.operators.ordering import number_rows
from postpulse.operators.scoring import with_tokens
from postpulse.operators.search import TopicRules
from postpulse.schemas import POSITION_COLUMNS
from postpulse.sources.workspace import checkpoint

_QUANTILE_ACCURACY = 1_000
_FREQUENT_ITEMS_ERROR = 3.5
_Z_95 = 1.96


def build_daily_author_sketches(posts: DataFrame) -> DataFrame:
    """Build an HLL sketch of ``authors`` and an exact count of ``posts`` per hashtag and day."""
    return (
        filter_dated_posts(
            posts.filter("author_id IS NOT NULL AND contains(text, '#')")
        )
        .select(
            explode_hashtags("text"), utc_day("event_time").alias("day"), "author_id"
        )
        .groupBy("hashtag", "day")
        .agg(agg.count(), sketches.hll_sketch("author_id").alias("authors"))
    )


def estimate_rolling_authors(daily_sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate daily and rolling distinct authors per hashtag from the daily sketches alone."""
    window = (
        Window.partitionBy("hashtag")
        .orderBy(F.unix_date("day"))
        .rangeBetween(1 - days, 0)
    )
    rolling_sketch = F.hll_union_agg("authors").over(window)
    return daily_sketches.select(
        "hashtag",
        "day",
        "posts",
        F.hll_sketch_estimate("authors").alias("approx_authors"),
        F.hll_sketch_estimate(rolling_sketch).alias(f"approx_authors_{days}d"),
    )


def estimate_audience_overlap(posts: DataFrame, rules: TopicRules) -> DataFrame:
    """Estimate the union and intersection sizes of the author sets for each pair of topics.

    Posts are aggregated to one theta sketch per topic before the self-join, so the join produces
    exactly one row per topic pair regardless of the number of posts.
    """
    topic_sketches = checkpoint(
        coalesce_by_cores(rules.by_topic(posts.filter("author_id IS NOT NULL")))
        .groupBy("topic")
        .agg(sketches.theta_sketch("author_id").alias("audience"))
    )
    topics = checkpoint(
        number_rows(topic_sketches.select("topic"), ["topic"]).join(
            topic_sketches, "topic"
        )
    )
    left = topics.toDF("topic_a", "number", "a")
    right = topics.toDF("topic_b", "number", "b")
    preceding_numbers = F.explode(F.sequence(F.lit(1), F.col("number") - 1))
    pairs = left.join(
        right.filter("number > 1").withColumn("number", preceding_numbers), "number"
    )
    union_size = sketches.estimate_union("a", "b")
    intersection_size = sketches.estimate_intersection("a", "b")
    estimates = {
        "approx_either": union_size,
        "approx_both": F.least(intersection_size, union_size),
    }
    return pairs.withColumns(estimates).select("topic_a", "topic_b", *estimates)


def estimate_polarity_percentiles(
    posts: DataFrame, percents: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate daily polarity percentiles, with a rank error of at most 0.1% of the day's posts."""
    fractions = [percent / 100 for percent in percents]
    quantiles = F.percentile_approx("polarity", fractions, _QUANTILE_ACCURACY)
    return (
        filter_dated_posts(posts.filter("polarity IS NOT NULL"))
        .groupBy(utc_day("event_time").alias("day"))
        .agg(
            agg.count(),
            F.map_from_arrays(F.lit(list(percents)), quantiles).alias("bands"),
        )
        .select("*", F.explode("bands").alias("percentile", "approx_polarity"))
        .select("day", "percentile", "posts", "approx_polarity")
    )


def estimate_frequent_words(
    posts: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find the words that make up at least ``min_share`` of each label's tokens.

    No word below ``min_share - tolerance`` is returned. A frequent-items sketch with m counters
    has a count error of at most 3.5 / m of all tokens. It is sized for half the tolerance, and
    the cutoff is ``min_share - tolerance / 2``.
    """
    num_counters = math.ceil(_FREQUENT_ITEMS_ERROR / (tolerance / 2))
    max_words = math.ceil(1 / (min_share - tolerance))
    top_k = F.call_function(
        "approx_top_k", F.col("token"), F.lit(max_words), F.lit(num_counters)
    )
    return (
        coalesce_by_cores(with_tokens(posts))
        .select("sentiment", F.explode("tokens").alias("token"))
        .groupBy("sentiment")
        .agg(top_k.alias("leaders"), agg.count("total_tokens"))
        .select(
            "sentiment",
            F.inline("leaders").alias("word", "approx_count"),
            "total_tokens",
        )
        .filter(
            F.col("approx_count") >= (min_share - tolerance / 2) * F.col("total_tokens")
        )
    )


def sample_messages(
    messages: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Sample messages deterministically by hashing the seed and each message's position."""
    normalized_hash = F.xxhash64(F.lit(seed), *POSITION_COLUMNS) / float(2**64) + 0.5
    return messages.filter(normalized_hash < fraction)


def estimate_label_shares(scored_sample: DataFrame) -> DataFrame:
    """Estimate each label's share from a sample, with its 95% margin of error."""
    share = F.try_divide("sampled", "sample_size")
    margin = _Z_95 * F.sqrt(F.try_divide(share * (1 - share), "sample_size"))
    return (
        scored_sample.agg(agg.count("sample_size"), *agg.label_counts())
        .select("sample_size", unpivot_label_counts("sampled"))
        .select("sentiment", "sample_size", "sampled")
        .withColumns({"approx_share": share, "margin": margin})
    )
