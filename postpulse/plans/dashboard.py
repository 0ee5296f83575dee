"""Jobs that query the post archive for the dashboard."""

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators.dedupe import deduplicate_with_counts
from postpulse.plans.inputs import Inputs
from postpulse.reports import dashboard
from postpulse.schemas import ARCHIVE_COLUMNS
from postpulse.sources.versions import store_and_read
from postpulse.sources.workspace import new_scratch_path


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all archived posts, with parsed event times, nulls for missing scores, and labels."""
    return Inputs(spark, data_dir).archive()


def dedupe_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate archived posts, keeping each post's earliest delivery and its delivery count."""
    return deduplicate_with_counts(read_archive(spark, data_dir))


def latest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recently archived posts."""
    return (
        Inputs(spark, data_dir)
        .dashboard()
        .newest()
        .select("position", *ARCHIVE_COLUMNS)
    )


def export_newest_first(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Export the full archive newest first, numbered and paginated, and return its index."""
    history = dashboard.paginate_history(
        read_archive(spark, data_dir).select(ARCHIVE_COLUMNS)
    )
    export = store_and_read(history, folder or new_scratch_path(spark, "export"))
    return export.select("position", "page", "id", "timestamp", "polarity")


def dashboard_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean scores, label counts and dominant label of the latest 1,000 posts."""
    return Inputs(spark, data_dir).dashboard().metrics()


def whole_history_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard metrics over the full archive."""
    return dashboard.metrics(read_archive(spark, data_dir))


def dashboard_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 20 posts with their scores and labels."""
    return Inputs(spark, data_dir).dashboard().feed()


def dashboard_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute snapshots of the dashboard metrics as of the end of each past hour."""
    return dashboard.metrics_by_hour(read_archive(spark, data_dir))


def sentiment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the post count and mean scores per label over the full archive."""
    return dashboard.compute_label_statistics(read_archive(spark, data_dir))


def sentiment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each label's percentage of the latest 1,000 posts and of the full archive."""
    inputs = Inputs(spark, data_dir)
    recent_posts = inputs.dashboard().newest(dashboard.METRICS_POSTS)
    return dashboard.compute_label_shares(recent_posts, inputs.archive())
