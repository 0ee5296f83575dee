"""Sentiment by entity: hashtags, mentioned accounts, link hosts and emoji."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions import aggregates as agg
from postpulse.functions.entities import (
    explode_mentions,
    emoji,
    hashtags,
    is_repost,
    link_hosts,
    mentions,
)
from postpulse.functions.expressions import array_value_counts
from postpulse.functions.labels import dominant_sentiment


def entities_by_kind(text_column: str) -> Column:
    """Extract entities as an array of ``(kind, found)`` structs, one per entity kind."""
    extractors = {"hashtag": hashtags, "mention": mentions, "host": link_hosts}
    entity_groups = (
        F.struct(F.lit(kind).alias("kind"), extract(text_column).alias("found"))
        for kind, extract in extractors.items()
    )
    return F.array(*entity_groups)


def extract_post_entities(search_results: DataFrame) -> DataFrame:
    """Extract each post's hashtags, mentions and link hosts, with their max count in any fetch."""
    return (
        search_results.select("post_id", F.inline(entities_by_kind("text")))
        .filter(F.size("found") > 0)
        .select(
            "post_id",
            "kind",
            F.inline(array_value_counts("found")).alias("entity", "occurrences"),
        )
        .groupBy("post_id", "kind", "entity")
        .agg(F.max("occurrences").alias("occurrences"))
    )


def accounts_by_name(accounts: DataFrame) -> DataFrame:
    """Deduplicate accounts by lowercase username (``name``), keeping the lowest id."""
    return accounts.groupBy(F.lower("username").alias("name")).agg(
        F.min("author_id").alias("account_id"),
        F.min_by("followers_count", "author_id").alias("followers_count"),
    )


def sentiment_by_mention(posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate sentiment by mentioned account.

    Reposts are excluded because they mention their source only as attribution.
    """
    mention_rows = posts.filter(~is_repost("text")).select(
        explode_mentions("text"), "polarity", "sentiment"
    )
    sentiment_stats = mention_rows.groupBy("name").agg(*agg.mood())
    enriched = accounts_by_name(accounts).join(sentiment_stats, "name", "right")
    return enriched.withColumnRenamed("name", "username")


def sentiment_by_host(posts: DataFrame) -> DataFrame:
    """Aggregate sentiment and count distinct authors by link host."""
    host_rows = posts.withColumn(
        "host", F.explode(F.array_distinct(link_hosts("text")))
    )
    return (
        host_rows.groupBy("host")
        .agg(*agg.mood(), agg.authors())
        .select("*", dominant_sentiment())
    )


def sentiment_by_emoji(posts: DataFrame) -> DataFrame:
    """Aggregate post sentiment by emoji.

    Emoji are stripped before scoring, so the scores reflect only the surrounding text.
    """
    emoji_rows = posts.withColumn("emoji", F.explode(F.array_distinct(emoji("text"))))
    return (
        emoji_rows.groupBy("emoji").agg(*agg.mood()).select("*", dominant_sentiment())
    )
