"""Sentiment reports for tracked topics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions import aggregates as agg
from postpulse.functions.clock import utc_day
from postpulse.operators.frames import filter_dated_posts
from postpulse.operators.scoring import Lexicon, score
from postpulse.operators.search import TopicRules, matched_topics, explode_topics

# A sentence ends after a newline, or after terminal punctuation followed by a space.
_SENTENCE_PATTERN = r"(?s)(?=.)(?:[^\n.!?;]++|[.!?;](?! ))*+.?"


def share_of_voice(posts: DataFrame, rules: TopicRules) -> DataFrame:
    """Compute each topic's daily net sentiment and share of the posts that match any topic."""
    # Each post has exactly one first topic, which gives the daily total in the same pass.
    first_topic_count = F.count_if(F.col("place") == 0).alias("as_first_topic")
    daily_matched_posts = F.sum("as_first_topic").over(Window.partitionBy("day"))
    return (
        rules.with_matches(filter_dated_posts(posts))
        .select(
            "event_time",
            "sentiment",
            F.posexplode(matched_topics()).alias("place", "topic"),
        )
        .groupBy(utc_day("event_time").alias("day"), "topic")
        .agg(agg.count(), *agg.label_counts(), first_topic_count)
        .withColumn(
            "net_sentiment", (F.col("positive") - F.col("negative")) / F.col("posts")
        )
        .withColumn("share_of_voice", F.col("posts") / daily_matched_posts)
        .drop("as_first_topic")
    )


def sentence_sentiment_by_topic(
    posts: DataFrame, rules: TopicRules, lexicon: Lexicon
) -> DataFrame:
    """Aggregate sentiment per topic, using only the sentences that mention it."""
    pattern = F.lit(_SENTENCE_PATTERN)
    sentences = posts.withColumn(
        "text", F.explode(F.regexp_extract_all("text", pattern, 0))
    )
    return (
        explode_topics(score(rules.matching(sentences), lexicon))
        .groupBy("topic")
        .agg(
            agg.count("sentences"),
            *agg.label_counts(),
            agg.mean("polarity"),
            agg.distinct("post_id", "posts"),
        )
    )
