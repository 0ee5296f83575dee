"""Reference SQL for the trend and data collection reports."""

from postpulse.plans.shared_sql import (
    ARCHIVE,
    COUNTS,
    DATED_POSTS,
    FETCHES,
    HOSTS,
    LANGUAGE,
    LATEST_FETCHES,
    MEANS,
    MESSAGES,
    SENTIMENT_AGGREGATES,
    assign_windows,
    score_sql,
    extract_prefixed_words,
)

SENTIMENT_TREND_HOURLY = f"""
SELECT window_start, window_end, count(*) AS posts, {COUNTS}, {MEANS}
FROM {assign_windows(ARCHIVE, 60)} GROUP BY 1, 2"""

SENTIMENT_TREND_SLIDING = f"""
SELECT window_start, window_end, count(*) AS posts, {COUNTS}, {MEANS}
FROM {assign_windows(ARCHIVE, 15)} GROUP BY 1, 2"""

SMOOTHED_TREND = f"""
WITH dated AS {assign_windows(ARCHIVE, 60)},
hours AS (
    SELECT unnest(generate_series(min(window_start), max(window_start), INTERVAL 1 HOUR))
        AS hour_start
    FROM dated)
SELECT hour_start, count(event_time) OVER (PARTITION BY hour_start) AS posts,
       count(event_time) OVER (ORDER BY hour_start) AS posts_so_far,
       avg(polarity) OVER (PARTITION BY hour_start) AS avg_polarity,
       avg(polarity) OVER (ORDER BY hour_start RANGE INTERVAL 23 HOUR PRECEDING)
           AS avg_polarity_24h,
       avg(polarity) OVER (ORDER BY hour_start) AS avg_polarity_so_far
FROM hours LEFT JOIN dated ON hour_start = window_start
QUALIFY row_number() OVER (PARTITION BY hour_start) = 1"""

WEEKLY_SENTIMENT_RHYTHM = f"""
SELECT isodow(event_time)::INT AS weekday, hour(event_time)::INT AS hour, {SENTIMENT_AGGREGATES}
FROM {DATED_POSTS} GROUP BY 1, 2"""

NEGATIVE_SPIKE_HOURS = f"""
WITH hours AS (
    SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS posts, {COUNTS}
    FROM {DATED_POSTS} GROUP BY 1),
compared AS (
    SELECT *, sum(negative) OVER day_before / sum(posts) OVER day_before AS b FROM hours
    WINDOW day_before AS (
        ORDER BY hour_start
        RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING))
SELECT hour_start, posts, negative, b AS baseline_share,
       CASE WHEN b > 0 AND b < 1 THEN (negative / posts - b) / sqrt(b * (1 - b) / posts) END
           AS z_score,
       posts >= 10 AND coalesce(z_score > 3, false) AS is_spike
FROM compared"""

EXPLAIN_NEGATIVE_SPIKES = f"""
WITH incidents AS (
    SELECT min(hour_start) AS started_at, max(hour_start) + INTERVAL 1 HOUR AS ended_at,
           sum(posts)::BIGINT AS incident_posts, sum(negative)::BIGINT AS incident_negative
    FROM (SELECT *, hour_start - to_hours(row_number() OVER (ORDER BY hour_start)) AS run
          FROM ({NEGATIVE_SPIKE_HOURS}) WHERE is_spike)
    GROUP BY run),
around AS MATERIALIZED (
    SELECT *, count(*) FILTER (event_time < started_at) OVER (PARTITION BY started_at) AS earlier
    FROM incidents JOIN {DATED_POSTS}
         ON event_time >= started_at - INTERVAL 24 HOUR AND event_time < ended_at),
named AS (
    SELECT *, list_distinct(['hashtag ' || tag FOR tag IN {extract_prefixed_words('#')}]
                            || ['mention ' || name FOR name IN {extract_prefixed_words('@')}]
                            || ['host ' || host FOR host IN {HOSTS} IF host <> '']) AS pairs
    FROM around WHERE sentiment = 'Negative')
SELECT started_at, ended_at, incident_posts, incident_negative, split_part(pair, ' ', 1) AS kind,
       split_part(pair, ' ', 2) AS entity, count(*) FILTER (event_time >= started_at) AS negative,
       (count(*) - negative) / earlier * incident_posts AS expected_negative,
       negative - expected_negative AS excess_negative
FROM (SELECT *, unnest(IF(len(pairs) > 0, pairs, ['none '])) AS pair FROM named)
GROUP BY started_at, ended_at, incident_posts, incident_negative, pair, earlier
HAVING negative > 0"""

SENTIMENT_BY_DAY_AND_LANGUAGE = f"""
SELECT ['day_lang', 'day', 'lang', 'total'][grouping(day, lang) + 1] AS grouping_level, day, lang,
       count(*) AS posts, {COUNTS}, count(DISTINCT author_id) AS authors, {MEANS}
FROM (SELECT * REPLACE ({LANGUAGE} AS lang) FROM {DATED_POSTS})
GROUP BY CUBE (day, lang) HAVING count(*) > 0"""

SENTIMENT_SHIFT_BY_LANGUAGE = f"""
WITH today AS (
    SELECT day, lang, count(*) / sum(count(*)) OVER (PARTITION BY day) AS share,
           avg(polarity) AS avg_polarity
    FROM (SELECT * REPLACE ({LANGUAGE} AS lang) FROM {DATED_POSTS} WHERE polarity IS NOT NULL)
    GROUP BY 1, 2),
yesterday(day, lang, previous_share, previous_polarity) AS (
    SELECT * REPLACE (day + 1 AS day) FROM today),
paired AS (
    SELECT day, lang, coalesce(share, 0) AS share, coalesce(previous_share, 0) AS previous_share,
           avg_polarity, previous_polarity
    FROM today FULL JOIN yesterday USING (day, lang))
SELECT *,
       coalesce(avg_polarity - previous_polarity, 0) * (share + previous_share) / 2 AS mood_effect,
       share * coalesce(avg_polarity, 0) - previous_share * coalesce(previous_polarity, 0)
           - mood_effect AS mix_effect
FROM paired SEMI JOIN today USING (day) SEMI JOIN yesterday USING (day)"""

SCORE_HISTOGRAM = f"""
WITH placed AS (
    SELECT greatest(-8, least(7, floor(8 * polarity))) AS polarity_bin,
           greatest(0, least(7, floor(8 * subjectivity))) AS subjectivity_bin, polarity
    FROM {ARCHIVE} WHERE polarity IS NOT NULL AND subjectivity IS NOT NULL),
grid AS (SELECT range AS polarity_bin, unnest(range(8)) AS subjectivity_bin FROM range(-8, 8))
SELECT grid.polarity_bin::INT AS polarity_bin, grid.subjectivity_bin::INT AS subjectivity_bin,
       count(polarity) AS posts, posts / greatest((SELECT count(*) FROM placed), 1) AS share
FROM grid LEFT JOIN placed USING (polarity_bin, subjectivity_bin) GROUP BY 1, 2"""

DAILY_EXTREME_POSTS = f"""
SELECT day, sentiment,
       row_number() OVER (
           PARTITION BY day, sentiment ORDER BY abs(polarity) DESC, subjectivity DESC, id)::INT
           AS position,
       id, text, polarity, subjectivity
FROM {DATED_POSTS} WHERE id IS NOT NULL AND sentiment <> 'Neutral' QUALIFY position <= 10"""

REPEAT_BIAS_REPORT = f"""
WITH by_delivery AS (
    SELECT event_time::DATE AS day, count(*) AS deliveries, avg(polarity) AS avg_by_delivery
    FROM {ARCHIVE} WHERE event_time IS NOT NULL GROUP BY 1),
by_post AS (
    SELECT day, count(*) AS posts, avg(polarity) AS avg_by_post FROM {DATED_POSTS} GROUP BY 1),
by_author AS (
    SELECT day, count(*) AS authors, max(written) AS busiest, avg(mood) AS avg_by_author
    FROM (SELECT day, count(*) AS written, avg(polarity) AS mood
          FROM {DATED_POSTS} WHERE author_id IS NOT NULL GROUP BY day, author_id)
    GROUP BY 1)
SELECT day, deliveries, coalesce(posts, 0) AS posts, coalesce(authors, 0) AS authors,
       coalesce(busiest, 0) AS busiest_author_posts, avg_by_delivery, avg_by_post, avg_by_author
FROM by_delivery LEFT JOIN by_post USING (day) LEFT JOIN by_author USING (day)"""

ENGAGEMENT_WEIGHTED_SENTIMENT = f"""
WITH weighted AS (
    SELECT created_at::DATE AS day, polarity, greatest(followers_count, 0) AS audience,
           greatest(public_metrics.repost_count, 0) + greatest(public_metrics.reply_count, 0)
           + greatest(public_metrics.like_count, 0) + greatest(public_metrics.quote_count, 0)
               AS reacted
    FROM {score_sql(LATEST_FETCHES)} LEFT JOIN accounts USING (author_id)
    WHERE created_at IS NOT NULL)
SELECT day, count(*) AS posts, sum(reacted)::BIGINT AS reactions, avg(polarity) AS avg_polarity,
       sum(polarity * reacted) / nullif(sum(reacted), 0) AS polarity_by_reactions,
       sum(polarity * audience) / nullif(sum(audience), 0) AS polarity_by_audience
FROM weighted GROUP BY 1"""

INGEST_LAG_BY_DAY = f"""
WITH lags AS (
    SELECT fetched_at::DATE AS day, (epoch_us(fetched_at) - epoch_us(created_at)) / 1e6 AS delay
    FROM {FETCHES} QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at) = 1)
SELECT * EXCLUDE (sorted), sorted[(len(sorted) + 1) // 2] AS median_lag,
       sorted[(95 * len(sorted) + 99) // 100] AS p95_lag, sorted[-1] AS max_lag
FROM (SELECT day, count(*) AS posts, count(*) FILTER (delay IS NULL) AS undated,
             count(*) FILTER (delay < 0) AS future_dated,
             count(*) FILTER (delay > 3600) AS over_an_hour,
             list(delay ORDER BY delay) FILTER (delay >= 0) AS sorted
      FROM lags GROUP BY 1)"""

POLLING_OVERLAP_BY_DAY = f"""
WITH numbered AS (
    SELECT min(fetched_at) OVER post AS first_fetch, fetched_at,
           row_number() OVER post AS number, count(*) OVER (PARTITION BY post_id) AS total
    FROM {FETCHES} WINDOW post AS (PARTITION BY post_id ORDER BY fetched_at))
SELECT first_fetch::DATE AS day, count(*) FILTER (number = 1) AS posts, count(*) AS fetches,
       count(*) FILTER (number = 2) AS repeated_posts, max(number) AS most_fetches,
       count(*) FILTER (number > 1) / fetches AS wasted_share,
       avg(epoch(fetched_at - first_fetch)) FILTER (number = total AND number > 1)
           AS avg_repeat_seconds
FROM numbered GROUP BY 1"""

COLLECTION_GAPS = f"""
WITH gaps AS (
    SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
    FROM (SELECT lag(fetched_at) OVER (ORDER BY fetched_at) AS gap_start, fetched_at AS gap_end
          FROM {FETCHES})
    WHERE gap_seconds > 600)
SELECT gaps.*, count(DISTINCT post_id) AS recovered_posts
FROM gaps LEFT JOIN {FETCHES}
     ON created_at > gap_start AND created_at < gap_end AND fetched_at >= gap_end
GROUP BY ALL"""

LATE_MESSAGE_PROFILE = f"""
WITH ordered AS (
    SELECT partition_no, event_time,
           max(event_time) OVER (PARTITION BY partition_no ORDER BY msg_offset) AS newest
    FROM {MESSAGES} WHERE event_time <= broker_time)
SELECT partition_no, allowance_minutes, count(*) AS messages,
       count(*) FILTER (event_time + to_minutes(allowance_minutes) < newest) AS too_late,
       too_late / messages AS too_late_share
FROM (SELECT *, unnest([1, 10, 60, 360, 1440]) AS allowance_minutes FROM ordered) GROUP BY 1, 2"""
