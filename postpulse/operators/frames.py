"""DataFrame helpers shared across operators."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.expressions import singleton_array
from postpulse.session import SHUFFLE_PARTITIONS

_TASKS_PER_CORE = 2
_TILE_SIZE = 128


def compute_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add or replace a column, evaluating its expensive expression only once per row.

    The optimizer inlines a regular column's expression into every filter and lambda that uses it.
    It cannot inline through a generator, and filters on other columns are still pushed down.
    """
    return df.withColumn(name, F.explode(singleton_array(expr)))


def filter_dated_posts(posts: DataFrame) -> DataFrame:
    """Keep posts with a non-null ``event_time``, parsing it only once."""
    return compute_once(posts, "event_time", F.col("event_time")).filter(
        F.isnotnull("event_time")
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def coalesce_by_cores(df: DataFrame) -> DataFrame:
    """Coalesce to fewer partitions while keeping enough to use all cores.

    Intended for stages where every task builds a large partial result that a single task merges.
    """
    spark = df.sparkSession
    min_partitions = spark.sparkContext.defaultParallelism * _TASKS_PER_CORE
    return df.coalesce(max(min_partitions, int(spark.conf.get(SHUFFLE_PARTITIONS))))


def explode_pairs(df: DataFrame, array_column: str, key: str) -> DataFrame:
    """Explode each row's sorted array of distinct elements into all pairs with ``a`` < ``b``.

    To avoid skew, long arrays are split into blocks and the block pairs are repartitioned before
    being exploded. ``key`` is the column that identifies each row.
    """
    other_columns = [name for name in df.columns if name != array_column]

    def explode_block_starts(start: Column) -> Column:
        return F.explode(F.sequence(start, F.size(array_column), F.lit(_TILE_SIZE)))

    blocks = (
        F.slice(array_column, F.col(f"_{side}"), _TILE_SIZE).alias(side)
        for side in "ab"
    )
    return (
        df.filter(F.size(array_column) > 1)
        .withColumn("_a", explode_block_starts(F.lit(1)))
        .withColumn("_b", explode_block_starts(F.col("_a")))
        .select(*other_columns, "_a", "_b", *blocks)
        .repartition(int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS)), key, "_a", "_b")
        .withColumn("a", F.explode("a"))
        .withColumn("b", F.explode("b"))
        .filter("a < b")
        .drop("_a", "_b")
    )
