"""Tests for parsing, formatting and truncating timestamps in UTC."""

import math
from datetime import date, datetime, timezone

from postpulse.functions import clock
from tests.support import at, make_df, collect_rows, texts, collect_column

TIMESTAMP_FORMAT_CASES = {
    "2025-03-03 00:00:07+00:00": at(seconds=7),
    "2025-03-03T00:00:07.179575Z": at(seconds=7.179575),
    "2025-03-03 05:30:00.5+05:30": at(seconds=0.5),
    "2025-03-03 00:00:07": None,
    "2025-03-03 00:00:07Z\n": None,
    "2025-03-03": None,
    "2025-02-30 00:00:07Z": None,
    "2025-03-03 00:00:60Z": None,
    "None": None,
    "": None,
    None: None,
}


def test_parses_only_complete_valid_timestamps(spark):
    parsed = collect_column(
        texts(spark, TIMESTAMP_FORMAT_CASES), clock.parse_created_at("text")
    )
    assert parsed == list(TIMESTAMP_FORMAT_CASES.values())


def test_formats_timestamps_in_utc_with_second_precision(spark):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 500_000, timezone.utc)
    df = make_df(
        spark, "time TIMESTAMP", [(at(seconds=-0.1),), (before_epoch,), (None,)]
    )
    assert collect_column(df, clock.format_created_at("time")) == [
        "2025-03-02 23:59:59+00:00",
        "1969-12-31 23:59:59+00:00",
        "None",
    ]


def test_day_and_hour_boundaries_use_utc(spark):
    df = make_df(spark, "time TIMESTAMP", [(at(microseconds=-1),), (at(),)])
    day = date(2025, 3, 3)
    truncated_df = df.select(
        clock.utc_day("time"), clock.utc_hour("time"), clock.is_on_date("time", day)
    )
    assert collect_rows(truncated_df) == [
        (date(2025, 3, 2), at(-60), False),
        (day, at(), True),
    ]


def test_ingest_time_is_null_outside_valid_range(spark):
    epoch_seconds = [
        at().timestamp() + 0.9999999,
        -0.5,
        253_402_300_800.0,
        math.inf,
        math.nan,
        None,
    ]
    timestamps = collect_column(
        make_df(spark, "s DOUBLE", zip(epoch_seconds)), clock.ingest_time("s")
    )
    assert timestamps == [
        datetime.fromtimestamp(math.floor(epoch_seconds[0]), timezone.utc),
        *[None] * 5,
    ]
