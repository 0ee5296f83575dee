"""The Parquet table of scored posts, written by the consumer and read by the dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse import schemas
from postpulse.functions.clock import (
    MAX_EPOCH_SECONDS,
    ingest_time,
    parse_created_at,
    utc_day,
)
from postpulse.functions.expressions import clamp, nan_to_null
from postpulse.functions.labels import classify_polarity
from postpulse.operators.ordering import top_n_two_stage
from postpulse.sources.files import Folder
from postpulse.sources.tables import empty_dataframe
from postpulse.sources.triggers import EVERY_MINUTE, Trigger, start

_DATE_COLUMN = "ingest_date"


def read_stored(
    spark: SparkSession, path: str, schema: str = schemas.SCORED_POST
) -> DataFrame:
    """Read a stored table as is, matching columns across files by name.

    A missing or empty directory yields no rows, while a corrupt file raises an error. For a
    streaming sink directory, only committed files are read.
    """
    return _scan(spark, path, schema).select(schemas.column_names(schema))


def _scan(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not Folder(spark, path).exists():
        return empty_dataframe(spark, schema)
    reader = spark.read.schema(f"{schema}, {_DATE_COLUMN} DATE").option(
        "ignoreCorruptFiles", False
    )
    return reader.parquet(path)


def read_scored(spark: SparkSession, path: str) -> DataFrame:
    """Read stored posts and apply ``prepare_for_analysis``."""
    return prepare_for_analysis(read_stored(spark, path))


def read_recent(spark: SparkSession, path: str, min_posts: int) -> DataFrame:
    """Like ``read_scored``, but read only far enough back to cover the latest ``min_posts`` posts.

    The cutoff is found by scanning only ingest timestamps, starting with the latest date partition
    and widening the range, so older partitions are pruned. In an unpartitioned table the cutoff
    still lets the scan skip older text, which makes up most of the data.
    """
    stored = _scan(spark, path, schemas.SCORED_POST)
    dates = [
        name.partition("=")[2]
        for name in Folder(spark, path).find(f"{_DATE_COLUMN}=[0-9]*")
    ]
    start_dates = [
        dates[-(4**step)] for step in range((len(dates).bit_length() + 1) // 2)
    ]
    for recent in (
        *(stored.filter(F.col(_DATE_COLUMN) >= date) for date in start_dates),
        stored,
    ):
        timestamps = recent.select(nan_to_null("timestamp").alias("time")).dropna()
        latest = top_n_two_stage(timestamps, [F.desc("time")], min_posts)
        post_count, cutoff = latest.agg(F.count("time"), F.min("time")).first()
        if post_count == min_posts:
            return prepare_for_analysis(recent.filter(F.col("timestamp") >= cutoff))
    return prepare_for_analysis(stored)


def prepare_for_analysis(posts: DataFrame) -> DataFrame:
    """Add a parsed ``event_time``, replace NaN with null, and fill in missing sentiment labels."""
    label = classify_polarity("polarity")
    if "sentiment" in posts.columns:
        label = F.coalesce("sentiment", label)
    return posts.select(
        "id",
        "text",
        "created_at",
        "author_id",
        "lang",
        *(
            nan_to_null(name).alias(name)
            for name in ("timestamp", "polarity", "subjectivity")
        ),
        label.alias("sentiment"),
        parse_created_at("created_at").alias("event_time"),
    )


def write_scored(posts: DataFrame, path: str) -> None:
    """Append a batch of scored posts to a table, which must not be a streaming sink."""
    if Folder(posts.sparkSession, path).exists("_spark_metadata"):
        raise ValueError(
            f"{path} belongs to a stream; its readers would never see these rows"
        )
    with_ingest_date(posts).write.mode("append").parquet(path, partitionBy=_DATE_COLUMN)


def append_scored(
    posts: DataFrame, path: str, checkpoint: str, trigger: Trigger = EVERY_MINUTE
) -> StreamingQuery:
    """Append a stream of scored posts to a table with exactly-once semantics."""
    writer = (
        with_ingest_date(posts).writeStream.format("parquet").partitionBy(_DATE_COLUMN)
    )
    return start(writer.option("path", path), checkpoint, trigger)


def with_ingest_date(posts: DataFrame) -> DataFrame:
    """Add the ``ingest_date`` partition column, clamping out-of-range timestamps."""
    timestamp = nan_to_null(
        "timestamp" if "timestamp" in posts.columns else F.lit(None)
    )
    clamped = F.when(F.isnotnull(timestamp), clamp(timestamp, 0, MAX_EPOCH_SECONDS))
    return posts.withColumn(_DATE_COLUMN, utc_day(ingest_time(clamped)))


def append_to_table(
    df: DataFrame, path: str, checkpoint: str, trigger: Trigger = EVERY_MINUTE
) -> StreamingQuery:
    """Append a stream to a Parquet directory with exactly-once semantics."""
    return start(
        df.writeStream.format("parquet").option("path", path), checkpoint, trigger
    )
