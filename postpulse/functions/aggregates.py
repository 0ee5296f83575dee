"""Aliased aggregate expressions shared by most reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from postpulse.functions.expressions import ColumnOrName, as_column, null_to_zero
from postpulse.functions.labels import LABELS


def count(alias: str = "posts") -> Column:
    """Count rows."""
    return F.count("*").alias(alias)


def distinct(column: str, alias: str) -> Column:
    """Return the exact count of distinct non-null values."""
    return F.count_distinct(column).alias(alias)


def authors() -> Column:
    """Count distinct non-null author IDs."""
    return distinct("author_id", "authors")


def mean(score_col: str) -> Column:
    """Return the mean of a score column as ``avg_<score_col>``, ignoring nulls."""
    return F.avg(score_col).alias(f"avg_{score_col}")


def mean_scores() -> tuple[Column, Column]:
    """Return the mean polarity and subjectivity."""
    return mean("polarity"), mean("subjectivity")


def label_counts() -> tuple[Column, ...]:
    """Count rows per label as ``positive``, ``neutral`` and ``negative``."""
    return tuple(
        F.count_if(F.col("sentiment") == label).alias(label.lower()) for label in LABELS
    )


def mood() -> tuple[Column, ...]:
    """Return a group's post count, per-label counts and mean polarity."""
    return count(), *label_counts(), mean("polarity")


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, preserving its name. Used to merge partial aggregates."""
    return [F.sum(name).alias(name) for name in columns]


def partial_mean_aggs(score_col: str) -> tuple[Column, Column]:
    """Return ``<score_col>_sum`` and ``<score_col>_count`` for rolling up a mean."""
    return F.sum(score_col).alias(f"{score_col}_sum"), F.count(score_col).alias(
        f"{score_col}_count"
    )


def merge_partial_means(score_col: str, alias: str | None = None) -> Column:
    """Merge ``partial_mean_aggs`` results into an overall mean, or null if there are no values."""
    total = F.sum(f"{score_col}_sum")
    row_count = F.sum(f"{score_col}_count")
    return F.try_divide(total, row_count).alias(alias or f"avg_{score_col}")


def sum_if(condition: Column, value: ColumnOrName) -> Column:
    """Sum a value over the rows matching a condition, returning 0 if none match."""
    return null_to_zero(F.sum(F.when(condition, as_column(value))))
