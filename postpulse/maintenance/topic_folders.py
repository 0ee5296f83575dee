"""Storage for routed posts, partitioned by topic so single-topic reads can prune partitions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.sources.versions import VersionedTable

ROUTE_SCHEMA = """
    post_id BIGINT, topic STRING, matched_terms BIGINT, first_term_id BIGINT,
    text STRING, created_at TIMESTAMP, author_id BIGINT, lang STRING"""

_SCHEMA = f"{ROUTE_SCHEMA}, folder STRING"
_MAX_FOLDER_NAME_LENGTH = 60


def _folder_name(topic: Column) -> Column:
    """Return a filesystem-safe name. Names can collide, so readers must also filter by topic."""
    return F.concat(
        F.lit("topic-"), F.left(F.url_encode(topic), F.lit(_MAX_FOLDER_NAME_LENGTH))
    )


def write_routes(routes: DataFrame, path: str) -> None:
    """Write a new version partitioned by topic, rebalancing skewed topics across tasks."""
    table = VersionedTable(routes.sparkSession, path, _SCHEMA)
    with_folder = routes.withColumn("folder", _folder_name(F.col("topic")))
    table.write(
        with_folder.hint("rebalance", "folder"),
        table.next_version(),
        partition_by="folder",
    )


def read_routes(spark: SparkSession, path: str, topic: str | None = None) -> DataFrame:
    """Read routed posts, including their text, optionally filtered to one topic."""
    routes = VersionedTable(spark, path, _SCHEMA).snapshot()
    if topic is not None:
        partition_filter = F.col("folder") == _folder_name(F.lit(topic))
        routes = routes.filter(partition_filter & (F.col("topic") == topic))
    return routes.drop("folder")
