"""Jobs that analyze author sentiment, posting behavior and the interaction graph."""

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators.scoring import score
from postpulse.plans.inputs import Inputs
from postpulse.reports import authors, network

_HABIT_COLUMNS = ("author_id", "text", "created_at", "fetched_at")


def author_sentiment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each author's post volume, sentiment and number of sentiment reversals."""
    return authors.build_sentiment_profiles(Inputs(spark, data_dir).archived_posts())


def flag_automated_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag authors with at least two automation signals among posting rate, repetition and links."""
    inputs = Inputs(spark, data_dir)
    return authors.flag_automated_authors(
        inputs.fetched_posts(*_HABIT_COLUMNS), inputs.table("accounts")
    )


def sentiment_of_people_and_robots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily sentiment separately for human and automated accounts."""
    inputs = Inputs(spark, data_dir)
    scored = score(inputs.fetched_posts(*_HABIT_COLUMNS), inputs.lexicon())
    return authors.sentiment_by_automation(
        scored, flag_automated_accounts(spark, data_dir)
    )


def mention_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's influence as its PageRank in the mention and repost graph."""
    inputs = Inputs(spark, data_dir)
    return network.influence(inputs.table("search_results"), inputs.table("accounts"))


def negative_repost_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts reachable through Negative reposts from their most reposted source."""
    inputs = Inputs(spark, data_dir)
    posts = inputs.texts("search_results")
    return network.compute_negative_reach(
        posts, inputs.table("accounts"), inputs.lexicon()
    )


def author_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the mention and repost graph and summarize their sentiment."""
    inputs = Inputs(spark, data_dir)
    scored = score(inputs.fetched_posts("author_id", "text"), inputs.lexicon())
    return network.camps(scored, inputs.table("accounts"))
