"""Helpers for building row and text keys and for adding columns without name collisions."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from postpulse.functions.expressions import ColumnOrName
from postpulse.operators.frames import compute_once


def sanitize_text(text: ColumnOrName) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def fingerprint(text: ColumnOrName) -> Column:
    """Compute a 128-bit hash of a text for use as a join or grouping key."""
    hashes = F.xxhash64(text).alias("high"), F.xxhash64(F.lit(1), text).alias("low")
    return F.struct(*hashes).alias("fingerprint")


def pack_rows(df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Pack all columns into a ``row`` struct so ``extra_cols`` cannot collide with their names."""
    return df.select(F.struct("*").alias("row"), *extra_cols)


def unpack_rows(df: DataFrame, **results: ColumnOrName) -> DataFrame:
    """Unpack the ``row`` struct and add ``results``, replacing columns with the same name."""
    if not results:
        return df.select("row.*")
    temp_col = _unique_column_name(df.schema["row"].dataType.names)
    result_struct = F.named_struct(
        *(arg for name in results for arg in (F.lit(name), results[name]))
    )
    return _flatten_struct(
        df.select("row", result_struct.alias(temp_col)).select("row.*", temp_col),
        temp_col,
    )


def with_text_columns(
    df: DataFrame,
    text: ColumnOrName,
    schema: str,
    make_processor: Callable[[], Callable[[str], tuple]],
) -> DataFrame:
    """Add or replace the columns in ``schema``, computed in Python from ``sanitize_text(text)``.

    ``make_processor`` runs once per task and returns a function that maps a text to its column
    values. Only the text is sent to Python, in Arrow batches, and no shuffle is required.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(output_schema)

    @F.arrow_udf(output_schema)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        process_text = make_processor()
        for batch in batches:
            yield pa.array([process_text(value.as_py()) for value in batch], arrow_type)

    temp_col = _unique_column_name(df.columns)
    return _flatten_struct(
        compute_once(df, temp_col, process_batches(sanitize_text(text))), temp_col
    )


def _unique_column_name(existing_names: list[str]) -> str:
    return "results" + "_" * max(map(len, existing_names))


def _flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    field_names = df.schema[struct_col].dataType.names
    return df.withColumns({name: F.col(struct_col)[name] for name in field_names}).drop(
        struct_col
    )
