"""JSON serialization and deserialization of posts for the message topic and the line feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.functions.clock import epoch_seconds, format_created_at, parse_created_at
from postpulse.functions.expressions import ColumnOrName, null_to_zero, singleton_array
from postpulse.functions.payloads import (
    encode_json_object,
    parse_json_object,
    decode_payload,
)
from postpulse.operators.frames import compute_once

VERDICT_OK = "ok"


def to_posts(
    search_results: DataFrame, ingest_time: ColumnOrName = "fetched_at"
) -> DataFrame:
    """Project search results onto the six message fields, dropping all other columns.

    Pass ``F.current_timestamp()`` as ``ingest_time`` if the source has no ingest timestamp.
    """
    return search_results.select(
        F.col("post_id").alias("id"),
        "text",
        format_created_at("created_at").alias("created_at"),
        "author_id",
        "lang",
        epoch_seconds(ingest_time).alias("timestamp"),
    )


def encode_messages(posts: DataFrame) -> DataFrame:
    """Serialize each post to a UTF-8 JSON ``payload``."""
    return posts.select(
        encode_json_object(*schemas.POST_COLUMNS).cast("binary").alias("payload")
    )


def encode_lines(posts: DataFrame) -> DataFrame:
    """Serialize each post's ``text`` and ``created_at`` to a ``json_line``."""
    return posts.select(encode_json_object("text", "created_at").alias("json_line"))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Replace ``payload`` with the six post fields, all null if the message is malformed."""
    return messages.select("*", F.inline(singleton_array(_parse_post_fields()))).drop(
        "payload"
    )


def decode_lines(lines: DataFrame) -> DataFrame:
    """Replace ``json_line`` with ``text`` and ``created_at``, both null if it is malformed."""
    fields = parse_json_object("json_line", schemas.LINE)
    return lines.select("*", F.inline(singleton_array(fields))).drop("json_line")


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add the six post fields and a ``verdict``: ``ok`` or the first validation error."""
    verdict = (
        F.when(null_to_zero(F.length("payload")) == 0, "empty")
        .when(F.isnull("post"), "malformed")
        .when(F.isnull("post.text"), "no_text")
        .when(F.isnull("post.id"), "no_id")
        .when(F.isnull(parse_created_at("post.created_at")), "bad_created_at")
        .when(F.isnull("post.timestamp"), "no_timestamp")
        .otherwise(VERDICT_OK)
    )
    validated = compute_once(
        compute_once(messages, "post", _parse_post_fields()), "verdict", verdict
    )
    return validated.select(*messages.columns, "post.*", "verdict")


def _parse_post_fields() -> Column:
    return parse_json_object(decode_payload("payload"), schemas.POST)
