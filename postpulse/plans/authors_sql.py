"""Reference SQL for the author jobs that have exact results."""

from postpulse.plans.shared_sql import (
    ACCOUNT_NAMES,
    DATED_POSTS,
    SENTIMENT_AGGREGATES,
    WORD_CHARS,
    score_sql,
)

AUTHOR_SENTIMENT_PROFILES = f"""
SELECT * EXCLUDE (opinions),
       coalesce(len([1 FOR place IN range(1, len(opinions))
                     IF opinions[place] <> opinions[place + 1]]), 0) AS mood_flips
FROM (SELECT author_id, {SENTIMENT_AGGREGATES}, min(event_time) AS first_post, max(event_time) AS last_post,
             last(sentiment ORDER BY event_time, id) AS latest_sentiment,
             list(sentiment ORDER BY event_time, id) FILTER (sentiment <> 'Neutral') AS opinions
      FROM {DATED_POSTS} WHERE id IS NOT NULL AND author_id IS NOT NULL GROUP BY 1)"""

NEGATIVE_REPOST_REACH = f"""
WITH RECURSIVE edges AS MATERIALIZED (
    SELECT DISTINCT account_id AS src, author_id AS dst
    FROM {score_sql('search_results')}
         JOIN {ACCOUNT_NAMES} ON name = lower(regexp_extract(text, '^RT @([{WORD_CHARS}]+): ', 1))
    WHERE sentiment = 'Negative' AND name <> '' AND author_id <> account_id),
reached(author_id, hops, reached_via) USING KEY (author_id) AS (
    (SELECT src, 0, NULL::BIGINT FROM edges GROUP BY src ORDER BY count(*) DESC, src LIMIT 1)
    UNION ALL
    SELECT dst, min(hops) + 1, min(src) FROM reached JOIN edges ON src = author_id
    WHERE dst NOT IN (SELECT author_id FROM recurring.reached) GROUP BY dst)
SELECT * FROM reached"""
