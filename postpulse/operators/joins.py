"""Skew-resistant joins that use broadcasting or hot-key salting."""

import logging
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.expressions import null_to_zero
from postpulse.session import BROADCAST_BYTES, ROWS_PER_JOIN_TASK
from postpulse.sources.workspace import cached, checkpoint, materialize

# Hot keys are hashed into a fixed number of slots, which caps their broadcast at 16 MiB.
_HOT_KEY_SLOTS = 2**20
_SALT_COLUMN = "_lane"
_BROADCASTS_PER_LOOP = 64
_BYTES_PER_FIELD = 16
_VARIABLE_WIDTH_TYPES = ("string", "binary", "array", "map", "struct")
_NONDETERMINISTIC_TYPE_PATTERN = re.compile(r"\b(?:double|float|array|map)\b")

_log = logging.getLogger(__name__)


def estimate_row_bytes(df: DataFrame) -> Column:
    """Return an expression that estimates each row's in-memory size in bytes."""
    size = F.lit(_BYTES_PER_FIELD * len(df.columns)).cast("long")
    for name, data_type in df.dtypes:
        if data_type.startswith(_VARIABLE_WIDTH_TYPES):
            size += null_to_zero(F.octet_length(F.col(name).cast("string")))
    return size


def estimate_table_bytes(df: DataFrame) -> int:
    """Estimate a DataFrame's in-memory size in bytes. Triggers a full scan."""
    return df.agg(null_to_zero(F.sum(estimate_row_bytes(df)))).first()[0]


def fits_broadcast(df: DataFrame, times: int = 1) -> bool:
    """Check whether ``times`` broadcasts of a DataFrame together fit the broadcast limit."""
    size = estimate_table_bytes(df)
    limit = BROADCAST_BYTES.of(df.sparkSession) // times
    _log.info(
        "a table of %s takes %d bytes; up to %d are broadcast", df.columns, size, limit
    )
    return size <= limit


def fits_repeated_broadcast(df: DataFrame) -> bool:
    """Check whether a DataFrame of this size can be broadcast in every iteration of a loop.

    Every broadcast is first collected on the driver, so all iterations share one broadcast limit.
    """
    return fits_broadcast(df, times=_BROADCASTS_PER_LOOP)


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    small: bool | None = None,
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with few rows per key.

    The lookup table is broadcast if it is small enough; otherwise hot keys are salted. In a loop
    where its size is constant, call ``fits_broadcast`` once and pass the result as ``small``.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Either side may be read more
    than once, so checkpoint inputs that are expensive to compute.
    """
    if small is None:
        small = fits_broadcast(lookup_df)
    if small:
        return rows.join(F.broadcast(lookup_df), list(keys), how)
    hot_keys = _find_hot_keys(rows, keys)
    salted = _salt_hot_keys(rows, keys, hot_keys)
    replicated = _replicate_hot_keys(lookup_df, keys, hot_keys)
    return salted.join(replicated, [*keys, _SALT_COLUMN], how).drop(_SALT_COLUMN)


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join two DataFrames that may both be skewed, salting and replicating each side."""
    left = materialize(left)
    right = materialize(right)
    hot_left = _find_hot_keys(left, keys)
    hot_right = _find_hot_keys(right, keys)
    salt_cols = ["_left_lane", "_right_lane"]
    left = _replicate_hot_keys(
        _salt_hot_keys(left, keys, hot_left, salt_cols[0]),
        keys,
        hot_right,
        salt_cols[1],
    )
    right = _replicate_hot_keys(
        _salt_hot_keys(right, keys, hot_right, salt_cols[1]),
        keys,
        hot_left,
        salt_cols[0],
    )
    return left.join(right, [*keys, *salt_cols]).drop(*salt_cols)


@contextmanager
def repeated_lookup(
    rows: DataFrame, keys: Sequence[str], small: bool
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins the same rows to successive lookup tables, like ``lookup_join``.

    The rows are salted, shuffled and sorted once; after that only the lookup tables are shuffled.
    If ``small`` is true they are broadcast instead, so their combined size must fit the limit.
    """
    if small:
        yield lambda lookup_df: lookup_join(rows, lookup_df, keys, small=True)
        return
    hot_keys = _find_hot_keys(rows, keys)
    join_keys = [*keys, _SALT_COLUMN]
    with cached(
        _salt_hot_keys(rows, keys, hot_keys)
        .repartition(*join_keys)
        .sortWithinPartitions(join_keys)
    ) as salted:
        yield lambda df: _merge_join(
            salted, _replicate_hot_keys(df, keys, hot_keys), join_keys
        ).drop(_SALT_COLUMN)


def prepare_lookup_join(
    reference_df: DataFrame, keys: Sequence[str], small: bool
) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Return a lookup join function for loops in which both sides change between iterations.

    Hot keys are detected once, from ``reference_df``, so no key should have many more rows than
    it has there. Lookup tables are broadcast only if ``small`` is true.
    """
    if small:
        return lambda rows, lookup_df: lookup_join(rows, lookup_df, keys, small=True)
    hot_keys = _find_hot_keys(reference_df, keys)
    join_keys = [*keys, _SALT_COLUMN]
    if hot_keys.isEmpty():
        return lambda rows, lookup_df: _merge_join(rows, lookup_df, keys)
    return lambda rows, lookup_df: _merge_join(
        _salt_hot_keys(rows, keys, hot_keys),
        _replicate_hot_keys(lookup_df, keys, hot_keys),
        join_keys,
    ).drop(_SALT_COLUMN)


def _merge_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner-join with a sort-merge hint so that Spark does not auto-broadcast either side."""
    return rows.join(lookup_df.hint("merge"), list(keys))


def _slot(keys: Sequence[str]) -> Column:
    """Hash the join key to a slot, casting to string so equal keys match across type widths."""
    return F.pmod(
        F.xxhash64(*(F.col(key).cast("string") for key in keys)), _HOT_KEY_SLOTS
    )


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hash slots and salt counts of keys that exceed the per-task row limit.

    Other keys that hash to the same slot are salted too, which is harmless.
    """
    rows_per_task = ROWS_PER_JOIN_TASK.of(rows.sparkSession)
    return checkpoint(
        rows.groupBy(*keys)
        .agg(F.ceil(F.count("*") / rows_per_task).alias("_lanes"))
        .filter("_lanes > 1")
        .groupBy(_slot(keys).alias("_slot"))
        .agg(F.max("_lanes").alias("_lanes"))
    )


def _with_salt_counts(
    df: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    joined = df.join(F.broadcast(hot_keys), _slot(keys) == F.col("_slot"), "left")
    return joined.drop("_slot").withColumn("_lanes", F.coalesce("_lanes", F.lit(1)))


def _salt_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame,
    salt_col: str = _SALT_COLUMN,
) -> DataFrame:
    """Salt each hot key's rows deterministically, so that task retries assign the same salts.

    Hashing the content spreads rows within a partition, and hashing the partition ID spreads
    duplicate rows from different partitions.
    """
    stable_cols = [
        name
        for name, data_type in rows.dtypes
        if not _NONDETERMINISTIC_TYPE_PATTERN.search(data_type)
    ]
    row_hash = F.xxhash64(F.spark_partition_id(), *stable_cols)
    salt = F.when(F.col("_lanes") > 1, F.pmod(row_hash, "_lanes")).otherwise(0)
    return (
        _with_salt_counts(rows, keys, hot_keys)
        .select("*", salt.alias(salt_col))
        .drop("_lanes")
    )


def _replicate_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame,
    salt_col: str = _SALT_COLUMN,
) -> DataFrame:
    """Replicate each hot key's rows once per salt value."""
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_lanes") - 1))
    return (
        _with_salt_counts(rows, keys, hot_keys)
        .withColumn(salt_col, all_salts)
        .drop("_lanes")
    )
