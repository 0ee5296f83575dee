"""The three sentiment labels and related column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from postpulse.functions.expressions import ColumnOrName, as_column

POSITIVE, NEUTRAL, NEGATIVE = LABELS = ("Positive", "Neutral", "Negative")
NO_LABEL = "N/A"
NEUTRAL_THRESHOLD = 0.1

# Names of the per-label count columns used in reports.
COUNT_COLUMNS = tuple(label.lower() for label in LABELS)


def classify_polarity(
    polarity: ColumnOrName, threshold: float | Column = NEUTRAL_THRESHOLD
) -> Column:
    """Map a polarity to a label. Null, NaN and values exactly at either threshold are Neutral."""
    polarity = as_column(polarity)
    return (
        F.when(F.isnan(polarity), NEUTRAL)
        .when(polarity > threshold, POSITIVE)
        .when(polarity < -threshold, NEGATIVE)
        .otherwise(NEUTRAL)
    )


def all_labels() -> Column:
    """Return the labels as an array, ordered from positive to negative."""
    return F.lit(list(LABELS))


def dominant_sentiment() -> Column:
    """Return the label with the highest count in a row. Ties go to the more negative label."""
    max_count = F.greatest(*COUNT_COLUMNS)
    return (
        F.when(max_count == 0, NO_LABEL)
        .when(max_count == F.col("negative"), NEGATIVE)
        .when(max_count == F.col("neutral"), NEUTRAL)
        .otherwise(POSITIVE)
        .alias("dominant_sentiment")
    )


def unpivot_label_counts(count_alias: str) -> Column:
    """Unpivot the three count columns into one row per ``sentiment``."""
    counts = F.map_from_arrays(all_labels(), F.array(*COUNT_COLUMNS))
    return F.explode(counts).alias("sentiment", count_alias)
