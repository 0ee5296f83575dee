"""Exact percentiles for arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions import aggregates as agg
from postpulse.functions.expressions import div, null_to_zero
from postpulse.operators.joins import fits_broadcast, lookup_join
from postpulse.operators.ordering import preceding_rows_window
from postpulse.sources.workspace import checkpoint, checkpoint_and_aggregate


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    percentiles: Sequence[int],
    num_buckets: int = 2**20,
) -> DataFrame:
    """Return the value at rank ceil(n * percent / 100) for each group and ``percent`` (1 to 100).

    ``value`` must be an integer, and neither it nor the keys may be null. Instead of sorting each
    group, build a histogram of about ``num_buckets`` buckets and repeatedly refine the bucket that
    contains the target rank, down to a single value. The input is read once per refinement level.
    """
    initial_targets = (
        df.groupBy(*keys)
        .agg(agg.count("size"), F.max(F.abs("value")).alias("reach"))
        .withColumn("percent", F.explode(F.lit(list(percentiles))))
        .withColumn("wanted", div(F.col("size") * F.col("percent") + 99, 100))
        .withColumn("bucket", F.lit(0))
    )
    targets, (max_abs_value,) = checkpoint_and_aggregate(
        initial_targets, null_to_zero(F.max("reach"))
    )
    can_broadcast = fits_broadcast(targets)
    rows_before = null_to_zero(
        F.sum("size").over(preceding_rows_window([*keys, "percent"], ["bucket"]))
    )

    bucket = F.lit(0)
    for width in _get_bucket_widths(max_abs_value, num_buckets):
        candidates = lookup_join(
            df.withColumn("bucket", bucket),
            targets,
            [*keys, "bucket"],
            small=can_broadcast,
        )
        bucket = div("value", width)
        targets = checkpoint(
            candidates.groupBy(*keys, "percent", "wanted", bucket.alias("bucket"))
            .agg(agg.count("size"))
            .withColumn("wanted", F.col("wanted") - rows_before)
            .filter("wanted BETWEEN 1 AND size")
        )
    return targets.select(*keys, "percent", F.col("bucket").alias("value"))


def _get_bucket_widths(max_abs_value: int, num_buckets: int) -> list[int]:
    widths = [1]
    while widths[-1] * num_buckets <= max_abs_value:
        widths.append(widths[-1] * num_buckets)
    return widths[::-1]
