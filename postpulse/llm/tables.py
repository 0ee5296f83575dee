"""Helpers for reading corpus tables and materializing intermediate results."""

from pyspark.sql import DataFrame, SparkSession

from postpulse.session import session_settings
from postpulse.sources.tables import repartition_small_input, table_path
from postpulse.sources.workspace import materialize

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a corpus directory."""
    return spark.read.parquet(table_path(data_dir, name))


def read_texts(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table for text processing, repartitioning small inputs to use all cores."""
    return repartition_small_input(
        read_table(spark, data_dir, name), table_path(data_dir, name)
    )


def save(df: DataFrame) -> DataFrame:
    """Materialize to the shared directory to truncate lineage, and clean up the shuffle files."""
    with session_settings(df.sparkSession, {_SHUFFLE_CLEANUP_KEY: True}):
        return materialize(df)
