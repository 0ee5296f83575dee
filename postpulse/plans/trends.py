"""Jobs that report sentiment trends and data collection quality."""

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators.frames import filter_dated_posts
from postpulse.operators.scoring import score
from postpulse.plans.inputs import Inputs
from postpulse.reports import collection, daily, incidents, spread, trends


def sentiment_trend_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and mean scores over one-hour tumbling event-time windows."""
    return trends.sentiment_trend(filter_dated_posts(Inputs(spark, data_dir).archive()))


def sentiment_trend_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and mean scores over one-hour windows sliding every 15 minutes."""
    return trends.sentiment_trend(
        filter_dated_posts(Inputs(spark, data_dir).archive()), slide="15 minutes"
    )


def smoothed_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled hourly series with a 24-hour moving average and running totals."""
    return trends.build_smoothed_series(Inputs(spark, data_dir).archive())


def weekly_sentiment_rhythm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by hour of week to distinguish weekly seasonality from anomalies."""
    return trends.sentiment_by_hour_of_week(Inputs(spark, data_dir).archived_posts())


def negative_spike_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours whose share of Negative posts is far above the trailing 24-hour baseline."""
    return trends.detect_negative_spikes(Inputs(spark, data_dir).archived_posts())


def explain_negative_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down Negative posts in each run of spike hours by hashtag, mention and link host."""
    return incidents.explain_spikes(Inputs(spark, data_dir).archived_posts())


def sentiment_by_day_and_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by day and language, with subtotals and a grand total."""
    return daily.build_day_language_cube(Inputs(spark, data_dir).archived_posts())


def sentiment_shift_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the daily change in mean polarity into within-language and language-mix effects."""
    return daily.shift_by_language(Inputs(spark, data_dir).archived_posts())


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin posts by polarity and subjectivity to distinguish polarized from neutral audiences."""
    return spread.build_score_histogram(Inputs(spark, data_dir).archive())


def daily_extreme_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most positive and ten most negative posts per day."""
    return daily.get_extreme_posts(Inputs(spark, data_dir).archived_posts())


def repeat_bias_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how duplicate deliveries and high-volume authors bias daily mean polarity."""
    inputs = Inputs(spark, data_dir)
    return daily.compute_repeat_bias(inputs.archive(), inputs.archived_posts())


def engagement_weighted_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily polarity weighted by post engagement and by author follower count."""
    inputs = Inputs(spark, data_dir)
    posts = inputs.fetched_posts("text", "created_at", "author_id", "public_metrics")
    return daily.compute_weighted_polarity(
        score(posts, inputs.lexicon()), inputs.table("accounts")
    )


def ingest_lag_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lag between post creation and first fetch for each day."""
    return collection.compute_ingest_lag(
        Inputs(spark, data_dir).table("search_results")
    )


def polling_overlap_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure duplicate fetches per day to help tune the polling interval."""
    return collection.compute_polling_overlap(
        Inputs(spark, data_dir).table("search_results")
    )


def collection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find poller outages so that missing data is not mistaken for inactivity."""
    return collection.find_collection_gaps(
        Inputs(spark, data_dir).table("search_results")
    )


def late_message_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lateness of out-of-order messages to help choose a watermark delay."""
    return collection.compute_lateness_profile(Inputs(spark, data_dir).messages())
