"""Helpers for building small tables and streams, and for comparing results."""

import importlib.util
import json
import math
import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postpulse.plans.catalog import JOBS
from postpulse.sources.tables import TABLE_SCHEMAS, table_path

Rows = Iterable[Mapping | tuple]

START = datetime(2025, 3, 3, tzinfo=timezone.utc)

# Scores are rounded to six decimals, and Spark and DuckDB may round ties differently.
TOLERANCE = 1.1e-6

# Synthetic lexicon: word, polarity, subjectivity, intensity.
WORDS = [
    ("love", 0.5, 0.625, 1.0),
    ("great", 0.75, 0.75, 1.0),
    ("good", 0.5, 0.5, 1.0),
    ("okay", 0.1, 0.25, 1.0),
    ("meh", -0.1, 0.25, 1.0),
    ("bad", -0.5, 0.625, 1.0),
    ("fail", -0.5, 0.25, 1.0),
    ("terrible", -1.0, 1.0, 1.0),
    ("very", 0.125, 0.25, 1.5),
    ("really", 0.125, 0.25, 1.25),
]


def at(minutes: float = 0, **kwargs: float) -> datetime:
    """Return the timestamp at the given offset from midnight UTC on the first test day."""
    return START + timedelta(minutes=minutes, **kwargs)


def make_arrow_table(schema: str, rows: Rows) -> pa.Table:
    """Build an Arrow table from tuples or mappings, filling missing columns with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: Rows) -> DataFrame:
    """Create a DataFrame from a DDL schema and in-memory rows."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def texts(spark: SparkSession, values: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame with a single ``text`` column."""
    return make_df(spark, "text STRING", [(value,) for value in values])


def write_tables(
    folder: Path, base_dir: str | None = None, **rows_by_table: Rows
) -> str:
    """Write every input table to ``folder``, prepending the rows from ``base_dir`` if given."""
    folder.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        table = make_arrow_table(schema, rows_by_table.get(name, ()))
        if base_dir:
            base_table = pq.read_table(
                table_path(base_dir, name), columns=table.column_names
            )
            table = pa.concat_tables([base_table.cast(table.schema), table])
        pq.write_table(table, table_path(str(folder), name))
    return str(folder)


def message(
    offset: int, broker_time: datetime, partition: int = 0, **fields: object
) -> dict:
    """Build a topic message with ``fields`` encoded as its JSON payload."""
    return {
        "partition_no": partition,
        "msg_offset": offset,
        "broker_time": broker_time,
        "payload": json.dumps(fields).encode(),
    }


class ParquetInputDir:
    """A Parquet input directory that tests append to one file at a time."""

    def __init__(self, folder: Path, schema: str):
        folder.mkdir()
        self.path = str(folder)
        self._schema = schema
        self._files = 0

    def add(self, *rows: Mapping | tuple) -> None:
        """Atomically add a Parquet file containing the given rows."""
        self._files += 1
        staging_path = Path(self.path, f".{self._files}")
        pq.write_table(make_arrow_table(self._schema, rows), staging_path)
        staging_path.rename(Path(self.path, f"{self._files}.parquet"))

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the directory as a streaming DataFrame."""
        return spark.readStream.schema(self._schema).parquet(self.path)


def delete_last_commit(checkpoint: str) -> None:
    """Simulate a crash between writing the last micro-batch's output and committing it."""
    commits_dir = Path(checkpoint, "commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime):
        return value.replace(tzinfo=value.tzinfo or timezone.utc).astimezone(
            timezone.utc
        )
    return value


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, preserving order and normalizing timestamps to UTC."""
    columns = (column.to_pylist() for column in df.toArrow().columns)
    return [tuple(map(_normalize_value, row)) for row in zip(*columns)]


def collect_column(df: DataFrame, column: Column | str) -> list:
    """Collect the values of a single column or expression into a list."""
    return [value for (value,) in collect_rows(df.select(column))]


def partition_sizes(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition."""
    partition_ids = df.select(F.spark_partition_id().alias("task"))
    return collect_column(partition_ids.groupBy("task").count(), "count")


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            repr(None if isinstance(value, float) else value) for value in row
        ]
        return non_float_key, [
            round(value, 5) if isinstance(value, float) else -math.inf for value in row
        ]

    return sorted((tuple(map(_normalize_value, row)) for row in rows), key=sort_key)


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=0, abs_tol=TOLERANCE)
    return type(found) is type(wanted) and found == wanted


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that a DataFrame matches the expected rows, ignoring row order."""
    actual_rows = _sort_rows(collect_rows(df))
    expected_rows = _sort_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"


def run_sql(query: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.read_parquet(table_path(data_dir, name)).create_view(name)
        result = conn.sql(query)
        return result.columns, result.fetchall()


def sql_rows(query: str, data_dir: str) -> list[tuple]:
    """Run a query with ``run_sql`` and return only the rows."""
    return run_sql(query, data_dir)[1]


def get_reference_sql(job_name: str) -> str | None:
    """Return a job's reference query from its companion ``_sql`` module, or None if it has none."""
    module_name = f"{JOBS[job_name].__module__}_sql"
    if not importlib.util.find_spec(module_name):
        return None
    return getattr(importlib.import_module(module_name), job_name.upper(), None)


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that a DataFrame's columns and rows match the result of a DuckDB query."""
    columns, rows = run_sql(query, data_dir)
    assert df.columns == columns, f"{df.columns} != {columns}"
    assert_rows(df, rows)


def physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def broadcast_rows(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the row count of each broadcast in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def run_marker_query() -> int:
        spark.range(1).collect()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    row_counts, start_id = [], run_marker_query()
    yield row_counts
    for execution_id in range(start_id + 1, run_marker_query()):
        if status_store.execution(execution_id).isDefined():
            metrics_text = status_store.executionMetrics(execution_id).mkString(";")
            metric_values = dict(re.findall(r"(\d+) -> ([\d,]+)", metrics_text))
            row_counts += [
                int(
                    metric_values.get(str(metric.accumulatorId()), "0").replace(",", "")
                )
                for node in as_java(status_store.planGraph(execution_id).allNodes())
                if node.name() == "BroadcastExchange"
                for metric in as_java(node.metrics())
                if metric.name() == "number of output rows"
            ]
