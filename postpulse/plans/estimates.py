"""Jobs that compute approximate results from sketches and samples."""

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators.codec import decode_messages
from postpulse.operators.scoring import score
from postpulse.plans.inputs import Inputs
from postpulse.reports import estimates
from postpulse.sources.scored import prepare_for_analysis
from postpulse.sources.versions import versioned_table_like
from postpulse.sources.workspace import new_scratch_path


def approx_weekly_hashtag_authors(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Store a sketch per hashtag and day, and estimate weekly distinct authors from the sketches.

    Rerunning with the same folder overwrites only the day partitions present in the input.
    """
    sketches = estimates.build_daily_author_sketches(Inputs(spark, data_dir).archive())
    table = versioned_table_like(
        sketches, folder or new_scratch_path(spark, "hashtag-sketches")
    )
    table.write(
        sketches.hint("rebalance", "day"), table.next_version(), partition_by="day"
    )
    return estimates.estimate_rolling_authors(table.partitions("day"))


def approx_topic_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of authors shared by each pair of tracked topics."""
    inputs = Inputs(spark, data_dir)
    return estimates.estimate_audience_overlap(
        inputs.texts("search_results"), inputs.topic_rules()
    )


def approx_polarity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily polarity percentiles, for bands around the trend line."""
    return estimates.estimate_polarity_percentiles(Inputs(spark, data_dir).archive())


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent words per label, for word clouds."""
    return estimates.estimate_frequent_words(
        prepare_for_analysis(Inputs(spark, data_dir).texts("post_archive"))
    )


def approx_shares_from_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the message log's label shares by decoding and scoring only a 10% sample."""
    inputs = Inputs(spark, data_dir)
    sample = estimates.sample_messages(inputs.table("topic_messages"))
    return estimates.estimate_label_shares(
        score(decode_messages(sample), inputs.lexicon())
    )
