"""Shards that all have the corpus's mixture of sources, by proportional stratified interleaving."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.expressions import div
from postpulse.llm.columns import pack_rows, unpack_rows
from postpulse.llm.shuffling import attach_outcomes, shuffle_within_strata
from postpulse.operators.ordering import number_rows


def assign_shards(
    docs: DataFrame,
    shards: int,
    seed: int = 0,
    key: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Add each row's ``shard``, from 0, and its gapless ``slot`` in that shard, from 0.

    The rows of each source are shuffled and ranked, and rank r of n becomes the fraction
    (r + 1/2) / n. Sorted by that fraction, every source is spread evenly over the whole order,
    which is then cut into runs whose lengths differ by at most one. So every shard, and every
    stretch of a shard, has the mixture of the corpus. The texts are shuffled once.

    A null source is a source of its own. Rows with a repeated or null key, and repeated rows, each
    get their own slot. Equal fractions are ordered at random. The result depends on the seed but
    not on the partitioning. With fewer rows than shards some shards stay empty. Columns named
    ``shard`` or ``slot`` are replaced, and all others pass through whatever they hold.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    identity = F.struct(F.col(key).alias("id"), F.col(source).alias("source"))
    rows = pack_rows(docs, identity.alias("key"))
    items = rows.select(
        "key", F.struct("key.source").alias("stratum"), F.lit(1).alias("size")
    )
    fraction = ((F.col("before") + 0.5) / F.col("stratum_size")).alias("fraction")
    ranked = shuffle_within_strata(items, seed).select("key", "draw", fraction)
    interleaved = number_rows(ranked, ["fraction", "draw", "key"])

    places = interleaved.select("key", (F.col("position") - 1).alias("outcome"))
    placed = attach_outcomes(rows, places)
    shard, slot = _compute_shard_and_slot(
        F.col("outcome"), max(docs.count(), 1), shards
    )
    return unpack_rows(placed, shard=shard, slot=slot)


def _compute_shard_and_slot(
    place: Column, total: int, shards: int
) -> tuple[Column, Column]:
    shard = div(place * shards, total)
    return shard.cast("int"), place - div(shard * total + shards - 1, shards)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a folder per ``shard``, whose files hold the rows in the order of their ``slot``."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
