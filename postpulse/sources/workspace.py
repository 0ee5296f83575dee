"""Checkpoint, materialize and cache intermediate results so that they survive executor loss."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Row, SparkSession

from postpulse.session import session_settings

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_CACHED_PLAN_REPARTITION_CONF = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session on a single machine may do without it. It gets a folder that ends with it.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or current_dir
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="postpulse-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if not current_dir or urlparse(shared_dir).path.rstrip("/") not in current_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate lineage, preserving partitioning and row order."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_and_aggregate(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, Row]:
    """Return the checkpointed DataFrame and its aggregates, for a loop's termination check."""
    checkpointed_df = checkpoint(rows)
    return checkpointed_df, checkpointed_df.agg(*aggregates).first()


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing to Parquet, which provides size statistics and column pruning."""
    path = new_scratch_path(rows.sparkSession, "intermediate")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame, merge_small: bool = False) -> Iterator[DataFrame]:
    """Cache ``rows`` until the context exits. Lost partitions are recomputed from lineage.

    ``merge_small`` lets Spark coalesce small partitions, at the cost of a shuffle in later joins.
    """
    with session_settings(
        rows.sparkSession, {_CACHED_PLAN_REPARTITION_CONF: merge_small}
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
