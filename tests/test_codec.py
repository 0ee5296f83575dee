"""Tests for JSON encoding and decoding of messages and lines. Malformed payloads are synthetic."""

import json

from hypothesis import given
from hypothesis import strategies as st

from postpulse import schemas
from postpulse.operators import codec
from tests.support import at, make_df, collect_rows, collect_column

ALL_NULL_ROW = (None,) * 6
VALID_POST = {
    "id": 1,
    "text": "",
    "created_at": "2025-03-03 00:00:00+00:00",
    "timestamp": 1,
}


def make_payload_df(spark, payloads):
    return make_df(spark, "payload BINARY", zip(payloads))


def test_encoded_message_has_six_fields_and_numeric_ids(spark):
    post = {"post_id": 2**63 - 1, "text": "hi", "fetched_at": at(microseconds=1)}
    search_results = make_df(spark, schemas.SEARCH_RESULT, [post])
    [payload] = collect_column(
        codec.encode_messages(codec.to_posts(search_results)), "payload"
    )
    assert json.loads(payload) == {
        "id": 2**63 - 1,
        "text": "hi",
        "created_at": "None",
        "author_id": None,
        "lang": None,
        "timestamp": at(microseconds=1).timestamp(),
    }


@given(st.lists(st.text(), min_size=30))
def test_text_round_trips_through_both_wire_formats(spark, input_texts):
    rows = [{"post_id": 1, "text": text, "fetched_at": at()} for text in input_texts]
    posts = codec.to_posts(make_df(spark, schemas.SEARCH_RESULT, rows))
    lines = codec.encode_lines(posts)
    assert (
        collect_column(codec.decode_messages(codec.encode_messages(posts)), "text")
        == input_texts
    )
    assert collect_column(codec.decode_lines(lines), "text") == input_texts
    assert not any(
        "\n" in line or "\r" in line for line in collect_column(lines, "json_line")
    )


def test_payload_decodes_to_nulls_unless_single_json_object(spark):
    malformed = [
        None,
        b"",
        b"{bad",
        b'{"id": 1',
        b'[{"id": 1}]',
        b'{"id": 1} x',
        b"{'id': 1}",
        b"7",
    ]
    assert collect_rows(codec.decode_messages(make_payload_df(spark, malformed))) == [
        ALL_NULL_ROW
    ] * len(malformed)


def test_payload_with_trailing_array_syntax_is_malformed(spark):
    suffixes = [',{"id":2}]', ",null] junk", "]", ',{"_seal":0}]', ",", ',{"text":"']
    malformed = [json.dumps(VALID_POST) + suffix for suffix in suffixes]
    messages = make_payload_df(spark, map(str.encode, malformed))
    assert collect_rows(codec.decode_messages(messages)) == [ALL_NULL_ROW] * len(
        suffixes
    )
    assert collect_column(codec.validate_messages(messages), "verdict") == [
        "malformed"
    ] * len(suffixes)
    lines = make_df(spark, "json_line STRING", zip(malformed))
    assert collect_rows(codec.decode_lines(lines)) == [(None, None)] * len(suffixes)


def test_invalid_field_does_not_affect_other_fields(spark):
    payload = b'{"timestamp": "12", "text": "caf\xe9", "id": 1745000000000000001, "lang": [1]}'
    assert collect_rows(codec.decode_messages(make_payload_df(spark, [payload]))) == [
        ("1745000000000000001", "caf�", None, None, "[1]", None)
    ]


def test_validation_reports_first_failed_check(spark):
    cases = {
        b"": "empty",
        None: "empty",
        b"[]": "malformed",
        b"{}": "no_text",
        json.dumps(VALID_POST | {"id": None, "timestamp": None}).encode(): "no_id",
        json.dumps(VALID_POST | {"created_at": "None"}).encode(): "bad_created_at",
        json.dumps(VALID_POST | {"timestamp": "now"}).encode(): "no_timestamp",
        json.dumps(VALID_POST).encode(): "ok",
    }
    assert collect_column(
        codec.validate_messages(make_payload_df(spark, cases)), "verdict"
    ) == [*cases.values()]
