"""Ranks, running totals and row numbers that never sort a large group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from postpulse.functions.expressions import ColumnOrName, as_column, null_to_zero
from postpulse.sources.workspace import checkpoint

Order = Sequence[ColumnOrName]

_MERGE_PARTITIONS = 256


def descending(columns: Sequence[str]) -> Order:
    """Return a descending sort order over the given columns, with nulls last."""
    return [F.desc_nulls_last(name) for name in columns]


def preceding_rows_window(keys: Sequence[str], order: Order) -> WindowSpec:
    """Return a window over all preceding rows in the group, excluding the current row."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return window.rowsBetween(Window.unboundedPreceding, -1)


def top_n(df: DataFrame, order: Order, limit: int) -> DataFrame:
    """Return the first ``limit`` rows in sort order. Spark keeps a heap per task and merges them."""
    return df.orderBy(*order).limit(limit)


def top_n_two_stage(df: DataFrame, order: Order, limit: int) -> DataFrame:
    """Like ``top_n``, but merge per-task results in two stages, for inputs with many partitions."""
    bucketed = df.withColumn("_lane", F.spark_partition_id() % _MERGE_PARTITIONS)
    return top_n(
        top_n_per_group(bucketed, ["_lane"], order, limit).select(df.columns),
        order,
        limit,
    )


def ranked_top_n(df: DataFrame, order: Order, limit: int) -> DataFrame:
    """Like ``top_n``, but prepend a 1-based ``position`` column."""
    position = F.row_number().over(Window.orderBy(*order))
    return top_n(df, order, limit).select(position.alias("position"), "*")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per group, with a ``position`` column after the keys.

    Spark applies the limit in every task before the shuffle, so skewed groups cost no more than
    others. This holds up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 rows).
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    non_key_cols = [name for name in df.columns if name not in keys]
    ranked = df.select(*keys, position.alias("position"), *non_key_cols)
    return ranked.filter(F.col("position") <= limit)


def partition_by_range(df: DataFrame, order: Order) -> DataFrame:
    """Range-partition into roughly equal parts and add each row's partition ID as ``range_no``."""
    return df.repartitionByRange(*order).withColumn("range_no", F.spark_partition_id())


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    chunk: ColumnOrName,
    sums: Mapping[str, ColumnOrName] | None = None,
    maxima: Mapping[str, ColumnOrName] | None = None,
) -> DataFrame:
    """Add running sums (0 if none) and maxima (null if none) over each group's preceding rows.

    ``chunk`` splits each group into manageable ranges and must be non-decreasing in ``order``.
    Chunks are processed in parallel, and the group-wide window sees only one row per chunk. Keys
    and chunks must not be null. The input is read twice, so checkpoint it if it is expensive.
    """
    sums, maxima = sums or {}, maxima or {}
    agg_exprs = {name: F.sum(value) for name, value in sums.items()}
    agg_exprs |= {name: F.max(value) for name, value in maxima.items()}
    chunk_keys = [*keys, "_chunk"]
    group_window = preceding_rows_window(keys, ["_chunk"])
    chunk_window = preceding_rows_window(chunk_keys, order)

    chunked = df.withColumn("_chunk", as_column(chunk))
    totals = chunked.groupBy(chunk_keys).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    preceding_totals = totals.withColumns(
        {name: null_to_zero(F.sum(name).over(group_window)) for name in sums}
        | {name: F.max(name).over(group_window) for name in maxima}
    )
    combined = chunked.join(preceding_totals, chunk_keys).withColumns(
        {
            name: F.col(name) + null_to_zero(agg_exprs[name].over(chunk_window))
            for name in sums
        }
        | {
            name: F.greatest(name, agg_exprs[name].over(chunk_window))
            for name in maxima
        }
    )
    return combined.select(*df.columns, *agg_exprs)


def number_rows(df: DataFrame, order: Order) -> DataFrame:
    """Sort the rows globally and add a consecutive, 1-based ``position``.

    The input partition ID breaks ties, so many identical rows can span several range partitions.
    Only the row number offsets are broadcast, with one row per range partition.
    """
    sorted_df = df.withColumn("_split", F.spark_partition_id()).orderBy(
        *order, "_split"
    )
    id_cols = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    indexed = checkpoint(sorted_df.drop("_split").withColumns(id_cols))

    range_stats = indexed.groupBy("_range").agg(
        F.count("*").alias("size"), F.min("_serial").alias("first_serial")
    )
    rows_before = null_to_zero(
        F.sum("size").over(preceding_rows_window([], ["_range"]))
    )
    offsets = range_stats.select(
        "_range", (rows_before + 1 - F.col("first_serial")).alias("_shift")
    )
    position = (F.col("_serial") + F.col("_shift")).alias("position")
    return indexed.join(F.broadcast(offsets), "_range").select(position, *df.columns)
