"""Mergeable, bounded-size sketches for approximate distinct counts and set operations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from postpulse.functions.expressions import ColumnOrName

# 2^14 registers or entries give a standard error of about 0.8%.
_PRECISION = 14


def _hash_if_not_null(value: ColumnOrName) -> Column:
    # Sketches skip empty strings, so hash the values first to make sure those are counted.
    return F.when(F.isnotnull(value), F.xxhash64(value))


def hll_sketch(value: ColumnOrName) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch."""
    return F.hll_sketch_agg(_hash_if_not_null(value), _PRECISION)


def estimate_distinct(value: ColumnOrName) -> Column:
    """Return an approximate count of distinct non-null values."""
    return F.hll_sketch_estimate(hll_sketch(value))


def theta_sketch(value: ColumnOrName) -> Column:
    """Aggregate the non-null values into a Theta sketch, which also supports intersection."""
    return F.theta_sketch_agg(_hash_if_not_null(value), _PRECISION)


def estimate_union(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Estimate the cardinality of the union of two Theta sketches."""
    return F.theta_sketch_estimate(F.theta_union(left, right, _PRECISION))


def estimate_intersection(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Estimate the cardinality of the intersection of two Theta sketches."""
    return F.theta_sketch_estimate(F.theta_intersection(left, right))
