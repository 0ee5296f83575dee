"""Reference SQL for the dashboard jobs."""

from postpulse.plans.shared_sql import (
    ARCHIVE,
    LABELS,
    MEANS,
    METRICS,
    POST_FIELDS,
    POSTS,
)

_NEWEST = f"""(
    SELECT *, row_number() OVER (
        ORDER BY timestamp DESC, id DESC, text DESC, created_at DESC, author_id DESC, lang DESC,
                 polarity DESC, subjectivity DESC) AS place
    FROM {ARCHIVE})"""

READ_ARCHIVE = f"SELECT * FROM {ARCHIVE}"

DEDUPE_POSTS = f"SELECT * FROM {POSTS}"

LATEST_POSTS = f"""
SELECT place::INT AS position, {POST_FIELDS}, polarity, subjectivity
FROM {_NEWEST} WHERE place <= 100"""

EXPORT_NEWEST_FIRST = f"""
SELECT place AS position, (place + 19) // 20 AS page, id, timestamp, polarity FROM {_NEWEST}"""

DASHBOARD_METRICS = f"""
SELECT *, round(avg_polarity::DECIMAL(38, 15), 3)::DOUBLE AS polarity_shown,
       round(avg_subjectivity::DECIMAL(38, 15), 3)::DOUBLE AS subjectivity_shown
FROM (SELECT {METRICS} FROM {_NEWEST} WHERE place <= 1000)"""

WHOLE_HISTORY_METRICS = f"SELECT {METRICS} FROM {ARCHIVE}"

DASHBOARD_FEED = f"""
SELECT place::INT AS position, text, polarity, subjectivity, sentiment,
       round(polarity::DECIMAL(38, 15), 2)::DOUBLE AS polarity_shown, created_at AS timestamp
FROM {_NEWEST} WHERE place <= 20"""

DASHBOARD_HISTORY = f"""
WITH timed AS MATERIALIZED (
    SELECT *, make_timestamp((floor(timestamp / 3600)::BIGINT + 1) * 3600000000) AS hour_end
    FROM {_NEWEST} WHERE timestamp >= 0 AND timestamp < 253402300800),
hours AS (SELECT hour_end AS as_of, min(place) AS newest FROM timed GROUP BY 1)
SELECT as_of, {METRICS}
FROM hours JOIN timed ON place BETWEEN newest AND newest + 999 GROUP BY 1"""

SENTIMENT_STATS = (
    f"SELECT sentiment, count(*) AS count, {MEANS} FROM {ARCHIVE} GROUP BY 1"
)

SENTIMENT_SHARES = f"""
SELECT label AS sentiment, position, recent_posts,
       100 * recent_posts / greatest(sum(recent_posts) OVER (), 1) AS recent_percent, all_posts,
       100 * all_posts / greatest(sum(all_posts) OVER (), 1) AS all_percent
FROM (SELECT label, position, count(*) FILTER (place <= 1000) AS recent_posts,
             count(place) AS all_posts
      FROM {LABELS} LEFT JOIN {_NEWEST} ON label = sentiment GROUP BY 1, 2)"""
