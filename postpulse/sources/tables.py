"""Readers for the input tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from postpulse import schemas
from postpulse.sources.files import Folder

TABLE_SCHEMAS = {
    "search_results": schemas.SEARCH_RESULT,
    "topic_messages": schemas.MESSAGE,
    "socket_lines": schemas.RECEIVED_LINE,
    "post_archive": schemas.ARCHIVED_POST,
    "labeled_posts": schemas.LABELED_POST,
    "accounts": schemas.ACCOUNT,
    "lexicon": schemas.LEXICON,
    "lexicon_edits": schemas.LEXICON_EDIT,
    "tracked_terms": schemas.TRACKED_TERM,
}

_ROW_GROUP_BYTES = 128 * 2**20
_TEXT_BYTES_PER_TASK = 128 * 2**10


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.sql(f"SELECT inline(CAST(NULL AS ARRAY<STRUCT<{schema}>>)) LIMIT 0")


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for text processing, repartitioning it if needed to use all cores."""
    return repartition_small_input(
        read_table(spark, data_dir, name), table_path(data_dir, name)
    )


def repartition_small_input(df: DataFrame, path: str) -> DataFrame:
    """Repartition ``df`` if scanning ``path`` may leave more than half of the cores idle.

    Text processing costs far more than the scan, which splits only at file and row group
    boundaries. Large tables already have enough splits and are not shuffled.
    """
    num_files, size_bytes = Folder(df.sparkSession, path).extent()
    tasks = min(
        df.sparkSession.sparkContext.defaultParallelism,
        size_bytes // _TEXT_BYTES_PER_TASK,
    )
    min_splits = max(num_files, 1 + size_bytes // _ROW_GROUP_BYTES)
    return df.repartition(tasks) if tasks >= 2 * min_splits else df
