"""Distribution of posts by polarity and subjectivity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.expressions import clamp, null_to_zero
from postpulse.operators.frames import union_by_name


def build_score_histogram(posts: DataFrame, bins: int = 8) -> DataFrame:
    """Build a 2D histogram with ``bins`` bins per unit of each score, including empty bins."""
    min_bins = {"polarity": -bins, "subjectivity": 0}

    def bucketize(score_col: str) -> Column:
        scaled = clamp(F.col(score_col) * bins, min_bins[score_col], bins - 1)
        return F.floor(scaled).cast("int").alias(f"{score_col}_bin")

    grid = posts.sparkSession.range(1, numPartitions=1).drop("id")
    for score_col, min_bin in min_bins.items():
        bin_indices = F.sequence(F.lit(min_bin), F.lit(bins - 1))
        grid = grid.withColumn(f"{score_col}_bin", F.explode(bin_indices))

    binned = posts.dropna(subset=list(min_bins)).select(
        *map(bucketize, min_bins), "polarity"
    )
    counts = (
        union_by_name(binned, grid)
        .groupBy(grid.columns)
        .agg(F.count("polarity").alias("posts"))
    )
    total = F.sum("posts").over(Window.partitionBy())
    return counts.withColumn("share", null_to_zero(F.try_divide("posts", total)))
