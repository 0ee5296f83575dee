"""Explicit schemas for wire formats and tables. Schemas are never inferred from files."""

POST = "id STRING, text STRING, created_at STRING, author_id STRING, lang STRING, timestamp DOUBLE"
LINE = "text STRING, created_at STRING"
SCORES = "polarity DOUBLE, subjectivity DOUBLE, sentiment STRING"
SCORED_POST = f"{POST}, cleaned_text STRING, {SCORES}"
LABEL_COUNTS = "positive BIGINT, neutral BIGINT, negative BIGINT"

POSITION = "partition_no BIGINT, msg_offset BIGINT"
ARRIVAL = f"{POSITION}, broker_time TIMESTAMP"
MESSAGE = f"{ARRIVAL}, payload BINARY"

SEARCH_RESULT = """
    post_id BIGINT, text STRING, created_at TIMESTAMP, author_id BIGINT, lang STRING,
    public_metrics STRUCT<
        repost_count: BIGINT, reply_count: BIGINT, like_count: BIGINT, quote_count: BIGINT>,
    fetched_at TIMESTAMP"""
RECEIVED_LINE = "received_at TIMESTAMP, json_line STRING"
ARCHIVED_POST = f"{POST}, polarity DOUBLE, subjectivity DOUBLE"
LABELED_POST = "post_id BIGINT, text STRING, lang STRING, hand_label STRING"
ACCOUNT = "author_id BIGINT, username STRING, followers_count BIGINT"
LEXICON = "word STRING, polarity DOUBLE, subjectivity DOUBLE, intensity DOUBLE"
LEXICON_EDIT = f"edit_id BIGINT, edit_kind STRING, {LEXICON}, edited_at TIMESTAMP"
TRACKED_TERM = "term_id BIGINT, topic STRING, keyword STRING, lang STRING"


def column_names(schema: str) -> list[str]:
    """Return the column names of a DDL schema string. Nested types are not supported."""
    return [field.split()[0] for field in schema.split(",")]


POST_COLUMNS = column_names(POST)
SCORE_COLUMNS = column_names(SCORES)
ARCHIVE_COLUMNS = column_names(ARCHIVED_POST)
POSITION_COLUMNS = column_names(POSITION)
