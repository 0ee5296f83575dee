"""Ingestion jobs that publish, decode, validate and consume posts into the stored table."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.functions import aggregates as agg
from postpulse.maintenance.quarantine import ValidatedMessages
from postpulse.operators import codec
from postpulse.operators.frames import union_by_name
from postpulse.plans.inputs import Inputs
from postpulse.reports.dashboard import (
    METRICS_POSTS,
    StoredDashboard,
    feed_with_metrics,
    compute_label_statistics,
    metrics,
)
from postpulse.sources.transport import LINE_FOLDER, TOPIC_FOLDER, Destination
from postpulse.sources.triggers import AVAILABLE_NOW
from postpulse.sources.workspace import new_scratch_path
from postpulse.streaming.consumer import Consumer
from postpulse.streaming.producer import Producer


def _build_consumer(inputs: Inputs, folder: str, **options) -> Consumer:
    table_path = f"{folder}/table"
    checkpoint_path = f"{folder}/checkpoints"
    return Consumer(
        inputs.spark, inputs.lexicon(), table_path, checkpoint_path, **options
    )


def _build_monitored_consumer(inputs: Inputs, folder: str) -> Consumer:
    return _build_consumer(
        inputs, folder, statistics=f"{folder}/statistics", monitor=f"{folder}/monitor"
    )


def publish_posts_to_topic(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Publish English posts matching the default keywords to a topic and read them back."""
    topic = Destination(TOPIC_FOLDER, folder or new_scratch_path(spark, "topic"))
    Producer(topic).publish(Inputs(spark, data_dir).texts("search_results"))
    return codec.decode_messages(topic.as_source().read(spark).select("payload"))


def publish_posts_as_lines(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Publish English posts matching the default keywords as JSON lines and read them back."""
    destination = Destination(LINE_FOLDER, folder or new_scratch_path(spark, "lines"))
    Producer(destination).publish(Inputs(spark, data_dir).texts("search_results"))
    return codec.decode_lines(destination.as_source().read(spark))


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the six post fields of each logged message. All six are null if decoding fails."""
    return Inputs(spark, data_dir).messages().drop("broker_time")


def validate_messages(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Store valid messages, quarantine invalid ones, and return each validation result."""
    outputs = ValidatedMessages(spark, folder or new_scratch_path(spark, "validated"))
    outputs.add_new(Inputs(spark, data_dir).texts("topic_messages"))
    return outputs.verdicts()


def consume_topic_to_table(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Consume the full message log and return the output table."""
    inputs = Inputs(spark, data_dir)
    consumer = _build_consumer(inputs, folder or new_scratch_path(spark, "consumer"))
    consumer.run(inputs.topic(), AVAILABLE_NOW)
    return consumer.read_table()


def consume_lines(spark: SparkSession, data_dir: str, folder: str = "") -> DataFrame:
    """Consume all received lines and return the scored posts."""
    inputs = Inputs(spark, data_dir)
    consumer = _build_consumer(inputs, folder or new_scratch_path(spark, "consumer"))
    consumer.run(inputs.line_feed(), AVAILABLE_NOW)
    return consumer.read_table().select("text", "created_at", *schemas.SCORE_COLUMNS)


def consume_topic_three_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the consumer with monitor, table and statistics sinks, and summarize each by label."""
    inputs = Inputs(spark, data_dir)
    consumer = _build_monitored_consumer(inputs, new_scratch_path(spark, "consumer"))
    replay = inputs.message_replay()
    replay.run(partial(consumer.start, codec.decode_messages(replay.stream)))
    stats_by_sink = {
        "monitor": compute_label_statistics(consumer.read_monitor()),
        "table": compute_label_statistics(consumer.read_table()),
        "statistics": consumer.read_statistics(),
    }
    return _union_with_label("output_name", stats_by_sink)


def resume_consumer_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop and restart the consumer as messages arrive, and audit the stored offsets."""
    inputs = Inputs(spark, data_dir)
    folder = new_scratch_path(spark, "consumer")
    consumer = _build_consumer(
        inputs, folder, statistics=f"{folder}/statistics", keep_position=True
    )
    replay = inputs.message_replay()
    posts = codec.decode_messages(replay.stream)
    for _ in replay.deliveries():
        consumer.drain(posts)
    # A restart with no new messages must leave the table unchanged.
    consumer.drain(posts)
    return (
        consumer.read_table()
        .groupBy("partition_no")
        .agg(
            agg.count("stored_rows"),
            agg.distinct("msg_offset", "distinct_offsets"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            *agg.label_counts(),
        )
    )


def search_to_dashboard(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Run the pipeline end to end: publish, consume, store, and compute dashboard metrics."""
    inputs = Inputs(spark, data_dir)
    folder = folder or new_scratch_path(spark, "end-to-end")
    topic = Destination(TOPIC_FOLDER, f"{folder}/topic")
    Producer(topic).publish(inputs.texts("search_results"))
    consumer = _build_consumer(inputs, folder)
    consumer.run(topic.as_source(), AVAILABLE_NOW)
    latest_posts = StoredDashboard(spark, consumer.table).newest(METRICS_POSTS)
    return metrics(latest_posts).select(_stored_row_count(consumer), "*")


def lines_to_dashboard(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Run end to end without a broker: consume lines and return the dashboard feed with metrics."""
    inputs = Inputs(spark, data_dir)
    consumer = _build_consumer(inputs, folder or new_scratch_path(spark, "consumer"))
    consumer.run(inputs.line_feed(), AVAILABLE_NOW)
    feed = feed_with_metrics(
        StoredDashboard(spark, consumer.table).newest(METRICS_POSTS)
    )
    metrics_start = feed.columns.index("total_posts")
    return feed.select(
        *feed.columns[:metrics_start],
        _stored_row_count(consumer),
        *feed.columns[metrics_start:],
    )


def topic_to_dashboard_charts(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Run the consumer with all sinks and return the data for the trend and label share charts."""
    inputs = Inputs(spark, data_dir)
    consumer = _build_monitored_consumer(
        inputs, folder or new_scratch_path(spark, "consumer")
    )
    consumer.run(inputs.topic(), AVAILABLE_NOW)
    dashboard = StoredDashboard(spark, consumer.table)
    return _union_with_label(
        "chart", {"trend": dashboard.trend(), "shares": dashboard.shares()}
    )


def _union_with_label(label_column: str, tables: dict[str, DataFrame]) -> DataFrame:
    return union_by_name(
        *(
            df.select(F.lit(name).alias(label_column), "*")
            for name, df in tables.items()
        )
    )


def _stored_row_count(consumer: Consumer) -> Column:
    return F.lit(consumer.read_table().count()).cast("long").alias("stored_rows")
