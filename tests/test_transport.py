"""Tests for transport options and record schemas. No broker or socket connection is made."""

import pytest

from postpulse.sources.transport import KAFKA, SOCKET, Destination, Source
from tests.support import at, make_df, collect_rows


def test_kafka_source_defaults_to_latest_offsets():
    source = Source(
        KAFKA, "broker.example:9092", "posts", options={"minPartitions": "64"}
    )
    assert source.reader_options() == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "posts",
        "startingOffsets": "latest",
        "minPartitions": "64",
    }
    assert (
        Source(KAFKA, start="oldest").reader_options()["startingOffsets"] == "earliest"
    )


def test_kafka_records_map_to_message_schema(spark):
    schema = "key BINARY, value BINARY, partition INT, offset LONG, timestamp TIMESTAMP"
    messages = Source(KAFKA).shape(make_df(spark, schema, [(None, b"{}", 2, 7, at())]))
    assert messages.columns == ["partition_no", "msg_offset", "broker_time", "payload"]
    assert collect_rows(messages) == [(2, 7, at(), b"{}")]


def test_kafka_sink_records_have_no_key(spark):
    sink = Destination(KAFKA, "broker.example:9092", "posts")
    assert sink.records(make_df(spark, "payload BINARY", [])).dtypes == [
        ("value", "binary")
    ]
    assert sink.writer_options() == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker.example:9092",
        "topic": "posts",
    }


def test_socket_source_yields_json_lines(spark):
    source = Source(SOCKET, "feed.example:9999")
    assert source.reader_options() == {
        "format": "socket",
        "host": "feed.example",
        "port": "9999",
    }
    assert source.shape(make_df(spark, "value STRING", [])).columns == ["json_line"]


def test_unknown_modes_are_rejected():
    with pytest.raises(ValueError, match="unknown source"):
        Source("pigeon")
    with pytest.raises(ValueError, match="unknown start position"):
        Source(start="middle")
    with pytest.raises(ValueError, match="unknown destination"):
        Destination(SOCKET)
