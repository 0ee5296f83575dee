"""Reference SQL for the table maintenance jobs."""

from postpulse.plans.ingest_sql import CONSUME_LINES, CONSUME_TOPIC_TO_TABLE
from postpulse.plans.shared_sql import ARCHIVE, FETCHES, MEANS, SCORED_MESSAGES

COMBINE_SCORED_SOURCES = f"""
SELECT 'topic' AS origin, * FROM ({CONSUME_TOPIC_TO_TABLE})
UNION ALL BY NAME SELECT 'lines' AS origin, * FROM ({CONSUME_LINES})
UNION ALL BY NAME SELECT 'archive' AS origin, * EXCLUDE (event_time) FROM {ARCHIVE}"""

BACKFILL_SCORED_TABLE = f"""
SELECT broker_time::DATE AS ingest_date, sentiment, count(*) AS messages,
       count(DISTINCT id) AS distinct_posts, {MEANS}
FROM {SCORED_MESSAGES} GROUP BY 1, 2"""

UPSERT_LATEST_POSTS = f"""
SELECT post_id, text, created_at, author_id, lang, public_metrics.*,
       min(fetched_at) OVER (PARTITION BY post_id) AS first_fetched_at,
       fetched_at AS last_fetched_at
FROM {FETCHES} QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1"""

REFRESH_DAILY_SUMMARY = f"""
SELECT event_time::DATE AS day, sentiment, count(*) AS posts,
       count(*) FILTER (timestamp >= epoch(event_time::DATE + 1)) AS late_posts,
       avg(polarity) AS avg_polarity
FROM {ARCHIVE} WHERE event_time IS NOT NULL GROUP BY 1, 2"""

EXPIRE_OLD_POSTS = f"""
SELECT date_trunc('hour', event_time) AS hour_start, sentiment,
       count(*) FILTER (expires IS NOT TRUE) AS kept_rows,
       count(*) FILTER (expires) AS expired_rows, {MEANS}
FROM (SELECT *, timestamp < epoch(TIMESTAMP '2025-02-24') AS expires FROM {ARCHIVE})
GROUP BY 1, 2"""
