"""Amplification reports: reposts and text copied across multiple accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions import aggregates as agg
from postpulse.functions.clock import utc_day
from postpulse.functions.entities import (
    is_repost,
    has_repost_source,
    extract_repost_body,
    extract_repost_source,
)
from postpulse.operators.frames import filter_dated_posts
from postpulse.operators.ordering import top_n_per_group
from postpulse.operators.scoring import with_tokens


def get_top_reposts(posts: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most reposted messages for each day."""
    repost_stats = (
        filter_dated_posts(posts.filter(has_repost_source("text")))
        .groupBy(
            utc_day("event_time").alias("day"),
            extract_repost_source("text").alias("source_name"),
            extract_repost_body("text").alias("body"),
        )
        .agg(
            agg.count("reposts"),
            agg.mean("polarity"),
            agg.distinct("author_id", "reposters"),
        )
    )
    return top_n_per_group(
        repost_stats, ["day"], [F.desc("reposts"), "source_name", "body"], limit
    )


def find_copied_slogans(posts: DataFrame, min_authors: int = 3) -> DataFrame:
    """Find text duplicated across authors, ignoring links, mentions and punctuation."""
    return (
        with_tokens(posts.filter(~is_repost("text")))
        .filter(F.size("tokens") > 0)
        .groupBy(F.array_join("tokens", " ").alias("slogan"))
        .agg(
            agg.authors(),
            agg.count(),
            agg.mean("polarity"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
        .filter(F.col("authors") >= min_authors)
    )
