"""Jobs that analyze post content: hashtags, mentions, tracked topics and amplification."""

from pyspark.sql import DataFrame, SparkSession

from postpulse.maintenance.topic_folders import read_routes, write_routes
from postpulse.operators.search import route_posts
from postpulse.plans.inputs import Inputs
from postpulse.reports import amplification, entities, hashtags, topics
from postpulse.sources.workspace import new_scratch_path


def extract_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract hashtags, mentions and link hosts from every fetched post."""
    return entities.extract_post_entities(
        Inputs(spark, data_dir).texts("search_results")
    )


def mention_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by mentioned account."""
    inputs = Inputs(spark, data_dir)
    return entities.sentiment_by_mention(
        inputs.archived_posts(), inputs.table("accounts")
    )


def link_host_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by link host."""
    return entities.sentiment_by_host(Inputs(spark, data_dir).archived_posts())


def emoji_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by emoji to assess the signal lost by stripping emoji before scoring."""
    return entities.sentiment_by_emoji(Inputs(spark, data_dir).archived_posts())


def hashtag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by hashtag."""
    return hashtags.sentiment_by_hashtag(Inputs(spark, data_dir).archived_posts())


def trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten fastest-growing hashtags per day with their mean polarity."""
    return hashtags.find_trending_hashtags(Inputs(spark, data_dir).archived_posts())


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-occurring hashtags to suggest additional keywords to track."""
    return hashtags.find_hashtag_pairs(Inputs(spark, data_dir).archived_posts())


def hashtag_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hashtags by co-occurrence and report each cluster's size and mean polarity."""
    return hashtags.cluster_hashtags(Inputs(spark, data_dir).archived_posts())


def route_by_topic(spark: SparkSession, data_dir: str, folder: str = "") -> DataFrame:
    """Match all fetched posts against the tracked terms and write the matches by topic."""
    inputs = Inputs(spark, data_dir)
    folder = folder or new_scratch_path(spark, "topics")
    write_routes(
        route_posts(inputs.texts("search_results"), inputs.topic_rules()), folder
    )
    return read_routes(spark, folder).select(
        "post_id", "topic", "matched_terms", "first_term_id"
    )


def topic_share_of_voice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily share of voice and net sentiment for each tracked topic."""
    inputs = Inputs(spark, data_dir)
    return topics.share_of_voice(inputs.archived_posts(), inputs.topic_rules())


def topic_sentence_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by topic, using only the sentences that mention the topic."""
    inputs = Inputs(spark, data_dir)
    posts = inputs.fetched_posts("text", "lang")
    return topics.sentence_sentiment_by_topic(
        posts, inputs.topic_rules(), inputs.lexicon()
    )


def most_reposted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most reposted messages per day with their mean polarity."""
    return amplification.get_top_reposts(Inputs(spark, data_dir).archived_posts())


def pasted_slogan_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find slogans posted by three or more accounts, excluding reposts."""
    return amplification.find_copied_slogans(Inputs(spark, data_dir).archived_posts())
