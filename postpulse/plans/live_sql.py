"""SQL equivalents of the streaming views' output after a full log replay."""

from postpulse.plans.scoring_sql import VALID_EDITS
from postpulse.plans.shared_sql import (
    COUNTS,
    FETCHES,
    MEANS,
    MESSAGES,
    METRICS,
    SENTIMENT_AGGREGATES,
    POST_FIELDS,
    SCORED_MESSAGES,
    by_topic,
    assign_windows,
    score_sql,
    extract_prefixed_words,
    to_utc,
)

_ARRIVAL_ORDER = "broker_time, partition_no, msg_offset"

_NEWEST = f"""(
    SELECT *, row_number() OVER (
        ORDER BY timestamp DESC, id DESC, partition_no DESC, msg_offset DESC)::INT AS position
    FROM {SCORED_MESSAGES})"""

_ON_TIME_MESSAGES = f"""(
    SELECT * FROM {SCORED_MESSAGES}
    WHERE event_time BETWEEN broker_time - INTERVAL 2 HOUR AND broker_time + INTERVAL 5 MINUTE)"""

STREAM_RUNNING_STATS = f"""
SELECT sentiment, count(*) AS count, {MEANS} FROM {SCORED_MESSAGES} GROUP BY 1"""

LIVE_DASHBOARD_METRICS = f"SELECT {METRICS} FROM {_NEWEST} WHERE position <= 1000"

LIVE_DASHBOARD_FEED = f"""
SELECT position, text, polarity, subjectivity, sentiment, created_at AS timestamp
FROM {_NEWEST} WHERE position <= 20"""

STREAM_HOURLY_TREND = f"""
SELECT window_start, window_end, count(*) AS posts, {COUNTS}, {MEANS}
FROM {assign_windows(_ON_TIME_MESSAGES, 60)} GROUP BY 1, 2"""

STREAM_TOPIC_SLIDING_TREND = f"""
SELECT topic, window_start, window_end, {SENTIMENT_AGGREGATES}
FROM {assign_windows(by_topic(_ON_TIME_MESSAGES), 15)} GROUP BY 1, 2, 3"""

STREAM_HASHTAG_LEADERS = f"""
SELECT day, row_number() OVER (PARTITION BY day ORDER BY posts DESC, hashtag)::INT AS position,
       * EXCLUDE (day)
FROM (SELECT broker_time::DATE AS day, hashtag, count(*) AS posts, {COUNTS}
      FROM (SELECT *, unnest(list_distinct({extract_prefixed_words('#')})) AS hashtag FROM {SCORED_MESSAGES})
      GROUP BY 1, 2)
QUALIFY position <= 10"""

STREAM_DEDUPE_POSTS = f"""
SELECT partition_no, msg_offset, broker_time, {POST_FIELDS} FROM {MESSAGES}
QUALIFY id IS NULL OR coalesce(
    lag(broker_time) OVER (PARTITION BY id ORDER BY {_ARRIVAL_ORDER}) < broker_time - INTERVAL 1 HOUR,
    true)"""

_SCORED_UNIQUE = score_sql(f"({STREAM_DEDUPE_POSTS})")

STREAM_NEGATIVE_ALERTS = f"""
SELECT topic, date_trunc('hour', broker_time) AS hour_start, count(*) AS posts,
       count(*) FILTER (sentiment = 'Negative') AS negative, negative / posts AS negative_share,
       min(polarity) AS worst_polarity, negative >= 3 AND negative > posts / 2 AS is_alert
FROM {by_topic(_SCORED_UNIQUE)} GROUP BY 1, 2"""

STREAM_AUTHOR_SESSIONS = f"""
WITH marked AS (
    SELECT *, lag(broker_time) OVER (PARTITION BY author_id ORDER BY broker_time)
              < broker_time - INTERVAL 30 MINUTE AS after_pause
    FROM {SCORED_MESSAGES} WHERE author_id IS NOT NULL),
counted AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY author_id ORDER BY broker_time)
              AS pauses
    FROM marked)
SELECT author_id, min(broker_time) AS session_start, max(broker_time) AS session_end,
       count(*) AS messages, {COUNTS}, avg(polarity) AS avg_polarity
FROM counted GROUP BY author_id, pauses"""

STREAM_NEGATIVE_STREAKS = f"""
WITH counted AS (
    SELECT *, count(*) FILTER (sentiment <> 'Negative')
              OVER (PARTITION BY author_id ORDER BY {_ARRIVAL_ORDER}) AS breaks
    FROM {_SCORED_UNIQUE} WHERE author_id IS NOT NULL)
SELECT first(partition_no ORDER BY {_ARRIVAL_ORDER}) AS partition_no,
       first(msg_offset ORDER BY {_ARRIVAL_ORDER}) AS msg_offset, author_id,
       min(broker_time) AS started_at, max(broker_time) AS ended_at, count(*) AS posts,
       avg(polarity) AS avg_polarity
FROM counted WHERE sentiment = 'Negative' GROUP BY author_id, breaks HAVING count(*) >= 3"""

_LEXICON_HISTORY = f"""(
    SELECT *, lead(since, 1, 'infinity') OVER (PARTITION BY word ORDER BY since, edit_id) AS until
    FROM (SELECT *, {to_utc('edited_at')} AS since FROM {VALID_EDITS}
          UNION ALL BY NAME
          SELECT *, 'set' AS edit_kind, TIMESTAMP '-infinity' AS since FROM lexicon)
    QUALIFY edit_kind = 'set')"""

STREAM_SCORE_WITH_LEXICON_EDITS = f"""
SELECT partition_no, msg_offset, id, polarity, subjectivity, sentiment
FROM {score_sql(MESSAGES, _LEXICON_HISTORY, 'since <= broker_time AND broker_time < until')}"""

STREAM_REPOST_MATCHES = f"""
WITH originals AS (
    SELECT *, 'RT @' || username || ': ' || text AS whole,
           IF(length(whole) > 140, whole[:139] || '…', whole) AS form
    FROM {score_sql(FETCHES)} JOIN accounts USING (author_id))
SELECT original.post_id AS original_id, repost.post_id AS repost_id, sentiment,
       min(epoch_us(repost.fetched_at) - epoch_us(original.fetched_at)) / 1e6 AS delay_seconds
FROM originals original JOIN {FETCHES} repost ON repost.text = form
WHERE repost.post_id <> original.post_id
  AND repost.fetched_at BETWEEN original.fetched_at AND original.fetched_at + INTERVAL 6 HOUR
GROUP BY 1, 2, 3"""
