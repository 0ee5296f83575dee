"""SQL equivalents of the publishing and consuming jobs."""

from postpulse.plans.shared_sql import (
    COUNTS,
    FETCHES,
    LABELS,
    LINES,
    MEANS,
    MESSAGES,
    METRICS,
    POST_FIELDS,
    SCORED_MESSAGES,
    WORD_CHARS,
    clean_text_sql,
    score_sql,
)

PUBLISH_POSTS_TO_TOPIC = f"""
SELECT post_id::VARCHAR AS id, text,
       coalesce(strftime(created_at, '%Y-%m-%d %H:%M:%S+00:00'), 'None') AS created_at,
       author_id::VARCHAR AS author_id, lang, epoch_us(fetched_at) / 1e6 AS timestamp
FROM {FETCHES}
WHERE lang = 'en'
  AND regexp_matches(text, '(?i)(^|[^{WORD_CHARS}])(#AI|artificial intelligence)($|[^{WORD_CHARS}])')"""

PUBLISH_POSTS_AS_LINES = f"SELECT text, created_at FROM ({PUBLISH_POSTS_TO_TOPIC})"

DECODE_MESSAGES = f"SELECT partition_no, msg_offset, {POST_FIELDS} FROM {MESSAGES}"

VALIDATE_MESSAGES = f"""
SELECT partition_no, msg_offset, id,
       CASE WHEN payload IS NULL OR octet_length(payload) = 0 THEN 'empty'
            WHEN body IS NULL THEN 'malformed'
            WHEN text IS NULL THEN 'no_text'
            WHEN id IS NULL THEN 'no_id'
            WHEN event_time IS NULL THEN 'bad_created_at'
            WHEN timestamp IS NULL THEN 'no_timestamp'
            ELSE 'ok' END AS verdict
FROM {MESSAGES}"""

CONSUME_TOPIC_TO_TABLE = f"""
SELECT {POST_FIELDS}, {clean_text_sql('text')} AS cleaned_text, polarity, subjectivity, sentiment
FROM {SCORED_MESSAGES}"""

CONSUME_LINES = f"SELECT * EXCLUDE (timestamp) FROM {score_sql(LINES)}"

CONSUME_TOPIC_THREE_OUTPUTS = f"""
SELECT unnest(['monitor', 'table', 'statistics']) AS output_name, *
FROM (SELECT sentiment, count(*) AS count, {MEANS} FROM {SCORED_MESSAGES} GROUP BY 1)"""

RESUME_CONSUMER_AFTER_STOP = f"""
SELECT partition_no, count(*) AS stored_rows, count(DISTINCT msg_offset) AS distinct_offsets,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, {COUNTS}
FROM {SCORED_MESSAGES} GROUP BY 1"""

SEARCH_TO_DASHBOARD = f"""
WITH stored AS {score_sql(f'({PUBLISH_POSTS_TO_TOPIC})')}
SELECT (SELECT count(*) FROM stored) AS stored_rows, *
FROM (SELECT {METRICS} FROM (SELECT * FROM stored ORDER BY timestamp DESC, id DESC LIMIT 1000))"""

LINES_TO_DASHBOARD = f"""
WITH stored AS (
    SELECT *, count(*) OVER () AS stored_rows,
           row_number() OVER (ORDER BY timestamp DESC, text DESC, created_at DESC) AS place
    FROM {score_sql(LINES)})
SELECT place::INT AS position, text, created_at, polarity, subjectivity, sentiment, stored_rows,
       figures.*
FROM stored, (SELECT {METRICS} FROM stored WHERE place <= 1000) figures WHERE place <= 20"""

TOPIC_TO_DASHBOARD_CHARTS = f"""
WITH stored AS {SCORED_MESSAGES},
charted AS (
    SELECT 'trend' AS chart, date_trunc('hour', event_time) AS hour_start, sentiment, polarity
    FROM stored WHERE event_time IS NOT NULL
    UNION ALL (SELECT 'shares', NULL, sentiment, polarity FROM stored
               ORDER BY timestamp DESC, id DESC, text DESC LIMIT 1000)
    UNION ALL SELECT 'shares', NULL, NULL, NULL)
SELECT chart, hour_start, label AS sentiment, count(*) FILTER (charted.sentiment = label) AS posts,
       avg(polarity) FILTER (charted.sentiment = label) AS avg_polarity,
       100 * posts / greatest(count(charted.sentiment), 1) AS percent
FROM charted, {LABELS} GROUP BY chart, hour_start, label"""
