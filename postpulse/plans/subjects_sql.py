"""Reference SQL for the hashtag, account, topic and repost jobs."""

from postpulse.plans.shared_sql import (
    ACCOUNT_NAMES,
    COUNTS,
    DATED_POSTS,
    DOMINANT_LABEL,
    HOSTS,
    LATEST_FETCHES,
    SENTIMENT_AGGREGATES,
    POSTS,
    TOKENS,
    WORD_CHARS,
    by_topic,
    score_sql,
    extract_prefixed_words,
)

EXTRACT_ENTITIES = f"""
WITH texts AS (SELECT DISTINCT post_id, text FROM search_results),
found AS (
    SELECT *, 'hashtag' AS kind, unnest({extract_prefixed_words('#')}) AS entity FROM texts
    UNION ALL SELECT *, 'mention', unnest({extract_prefixed_words('@')}) FROM texts
    UNION ALL SELECT *, 'host', unnest({HOSTS}) FROM texts)
SELECT post_id, kind, entity, max(times) AS occurrences
FROM (SELECT *, count(*) AS times FROM found WHERE entity <> '' GROUP BY ALL) GROUP BY ALL"""

MENTION_SENTIMENT = f"""
SELECT name AS username, account_id, followers_count, {SENTIMENT_AGGREGATES}
FROM (SELECT *, unnest(list_distinct({extract_prefixed_words('@')})) AS name
      FROM {POSTS} WHERE NOT starts_with(text, 'RT @'))
     LEFT JOIN {ACCOUNT_NAMES} USING (name)
GROUP BY 1, 2, 3"""

LINK_HOST_SENTIMENT = f"""
SELECT host, {SENTIMENT_AGGREGATES}, count(DISTINCT author_id) AS authors, {DOMINANT_LABEL}
FROM (SELECT *, unnest(list_distinct({HOSTS})) AS host FROM {POSTS}) WHERE host <> '' GROUP BY 1"""

EMOJI_SENTIMENT = f"""
SELECT emoji, {SENTIMENT_AGGREGATES}, {DOMINANT_LABEL}
FROM (SELECT *, unnest(list_distinct(regexp_extract_all(text, '.'))) AS emoji FROM {POSTS})
WHERE unicode(emoji) BETWEEN {0x2600} AND {0x27BF}
   OR unicode(emoji) BETWEEN {0x1F300} AND {0x1FAFF}
      AND unicode(emoji) NOT BETWEEN {0x1F3FB} AND {0x1F3FF}
GROUP BY 1"""

_WITH_TAGGED = f"""
WITH RECURSIVE tagged AS MATERIALIZED (
    SELECT *, unnest(list_distinct({extract_prefixed_words('#')})) AS hashtag
    FROM (SELECT *, row_number() OVER () AS row_id FROM {POSTS}))"""

_WITH_PAIRS = f"""{_WITH_TAGGED},
counted AS (SELECT *, count(*) OVER (PARTITION BY hashtag) AS uses FROM tagged),
pairs AS MATERIALIZED (
    SELECT a.hashtag AS hashtag_a, b.hashtag AS hashtag_b, count(*) AS posts,
           avg(a.polarity) AS avg_polarity, count(*) / (a.uses + b.uses - count(*)) AS jaccard
    FROM counted a JOIN counted b USING (row_id)
    GROUP BY 1, 2, a.uses, b.uses HAVING count(*) >= 2)"""

HASHTAG_SENTIMENT = f"""{_WITH_TAGGED}
SELECT hashtag, {SENTIMENT_AGGREGATES}, count(DISTINCT author_id) AS authors, {DOMINANT_LABEL} FROM tagged GROUP BY 1"""

TRENDING_HASHTAGS = f"""{_WITH_TAGGED},
daily AS (
    SELECT event_time::DATE AS day, hashtag, count(*) AS posts, avg(polarity) AS avg_polarity
    FROM tagged WHERE event_time IS NOT NULL GROUP BY 1, 2),
compared AS (
    SELECT today.*, coalesce(before.posts, 0) AS previous_posts,
           (today.posts + 1) / (previous_posts + 1) AS growth
    FROM daily today
         LEFT JOIN daily before ON before.hashtag = today.hashtag AND before.day = today.day - 1)
SELECT day,
       row_number() OVER (PARTITION BY day ORDER BY growth DESC, posts DESC, hashtag)::INT
           AS position,
       hashtag, posts, previous_posts, growth, avg_polarity
FROM compared QUALIFY position <= 10"""

HASHTAG_PAIRS = f"{_WITH_PAIRS} SELECT * FROM pairs WHERE hashtag_a < hashtag_b"

HASHTAG_CLUSTERS = f"""{_WITH_PAIRS},
reached(hashtag, other) AS (
    SELECT hashtag, hashtag FROM tagged
    UNION SELECT hashtag, hashtag_b FROM reached JOIN pairs ON other = hashtag_a
          WHERE jaccard >= 0.1::DOUBLE),
members AS (SELECT hashtag, min(other) AS cluster_name, count(*) AS cluster_size
            FROM reached GROUP BY 1),
clusters AS (
    SELECT cluster_name, count(*) AS cluster_posts, avg(polarity) AS cluster_polarity
    FROM (SELECT DISTINCT cluster_name, row_id, polarity FROM tagged JOIN members USING (hashtag))
    GROUP BY 1)
SELECT * FROM members JOIN clusters USING (cluster_name)"""

ROUTE_BY_TOPIC = f"""
SELECT post_id, topic, count(DISTINCT term_id) AS matched_terms, min(term_id) AS first_term_id
FROM (SELECT *, unnest(term_ids) AS term_id FROM {by_topic('search_results')}) GROUP BY 1, 2"""

TOPIC_SHARE_OF_VOICE = f"""
WITH topical AS (
    SELECT *, count(DISTINCT post_number) OVER (PARTITION BY day) AS day_posts
    FROM {by_topic(f'(SELECT *, row_number() OVER () AS post_number FROM {DATED_POSTS})')})
SELECT day, topic, count(*) AS posts, {COUNTS}, (positive - negative) / posts AS net_sentiment,
       posts / day_posts AS share_of_voice
FROM topical GROUP BY day, topic, day_posts"""

_SENTENCES = rf"""(
    SELECT post_id, lang, unnest(regexp_extract_all(text, '(?s).*?(?:\n|[.!?;] |$)')) AS text
    FROM {LATEST_FETCHES})"""

TOPIC_SENTENCE_SENTIMENT = f"""
SELECT topic, count(*) AS sentences, {COUNTS}, avg(polarity) AS avg_polarity,
       count(DISTINCT post_id) AS posts
FROM {score_sql(by_topic(_SENTENCES))} GROUP BY 1"""

MOST_REPOSTED = f"""
WITH parsed AS (
    SELECT *, regexp_extract(text, '(?s)^RT @([{WORD_CHARS}]+): (.*)', ['name', 'body']) AS repost
    FROM {DATED_POSTS}),
messages AS (
    SELECT day, lower(repost.name) AS source_name, repost.body AS body, count(*) AS reposts,
           avg(polarity) AS avg_polarity, count(DISTINCT author_id) AS reposters
    FROM parsed WHERE repost.name <> '' GROUP BY 1, 2, 3)
SELECT day,
       row_number() OVER (PARTITION BY day ORDER BY reposts DESC, source_name, body)::INT
           AS position,
       * EXCLUDE (day)
FROM messages QUALIFY position <= 10"""

PASTED_SLOGAN_CAMPAIGNS = f"""
SELECT slogan, count(DISTINCT author_id) AS authors, count(*) AS posts,
       avg(polarity) AS avg_polarity, min(event_time) AS first_seen, max(event_time) AS last_seen
FROM (SELECT *, array_to_string({TOKENS}, ' ') AS slogan FROM {POSTS})
WHERE NOT starts_with(text, 'RT @') AND slogan <> '' GROUP BY 1 HAVING authors >= 3"""
