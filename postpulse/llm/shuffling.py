"""Seeded shuffling within strata, computed on narrow rows and then attached to the full rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.expressions import null_to_zero
from postpulse.operators.frames import union_by_name
from postpulse.operators.ordering import preceding_rows_window
from postpulse.session import SHUFFLE_PARTITIONS

_CHUNKS_PER_PARTITION = 4


def shuffle_within_strata(items: DataFrame, seed: int) -> DataFrame:
    """Randomly order the items in each ``stratum`` and compute a running total of their ``size``.

    Adds the random sort key ``draw``, the cumulative size ``before`` each item and the
    ``stratum_size``. The order depends only on the seed and each item's ``key``. Items with the
    same key are numbered as ``copy`` 1, 2, ... and hashed separately. To avoid skew, each stratum
    is split into chunks by the leading bits of ``draw``, which spreads the largest stratum over
    all tasks; only its chunk totals are combined in a single task.
    """
    num_partitions = int(items.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    chunk_bits = (num_partitions * _CHUNKS_PER_PARTITION).bit_length()
    hashed = (
        items.groupBy("key", "stratum", "size")
        .agg(F.count("*").alias("copy"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copy")))
        .withColumn("draw", F.xxhash64(F.lit(seed), "key", "copy"))
        .withColumn("chunk", F.shiftright("draw", 64 - chunk_bits))
    )
    chunk_keys = ["stratum", "chunk"]
    chunk_totals = hashed.groupBy(chunk_keys).agg(F.sum("size").alias("size"))
    chunk_offsets = chunk_totals.select(
        *chunk_keys,
        null_to_zero(
            F.sum("size").over(preceding_rows_window(["stratum"], ["chunk"]))
        ).alias("before"),
        F.sum("size").over(Window.partitionBy("stratum")).alias("stratum_size"),
    )
    local_offset = null_to_zero(
        F.sum("size").over(preceding_rows_window(chunk_keys, ["draw", "key", "copy"]))
    )
    return (
        hashed.join(chunk_offsets, chunk_keys)
        .withColumn("before", F.col("before") + local_offset)
        .drop("chunk")
    )


def attach_outcomes(rows: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Pair each ``row`` with one ``outcome`` by ``key``. Each key must have one outcome per row.

    Pairing by sorting shuffles the wide rows only once, unlike a join on the copy number.
    """
    tie_break = F.xxhash64(F.col("row").cast("string"))
    combined = union_by_name(
        rows.withColumn("tie_break", tie_break), outcomes
    ).repartition("key")
    side_window = Window.partitionBy("key", F.isnull("row")).orderBy(
        "outcome", "tie_break"
    )
    return (
        combined.withColumn("copy", F.row_number().over(side_window))
        .withColumn("outcome", F.max("outcome").over(Window.partitionBy("key", "copy")))
        .filter(F.isnotnull("row"))
        .select("row", "outcome")
    )
