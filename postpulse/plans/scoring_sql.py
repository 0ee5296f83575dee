"""SQL equivalents of the scoring and lexicon jobs."""

from postpulse.plans.shared_sql import (
    FETCHES,
    LABELS,
    LANGUAGE,
    LATEST_FETCHES,
    POSTS,
    TOKENS,
    clean_text_sql,
    label,
    score_sql,
    with_phrases,
)

CLEAN_TEXT = f"SELECT post_id, fetched_at, {clean_text_sql('text')} AS cleaned_text FROM {FETCHES}"

SCORE_POSTS = f"""
SELECT post_id, fetched_at, polarity, subjectivity, sentiment FROM {score_sql(FETCHES)}"""

VALID_EDITS = """(
    SELECT * REPLACE (lower(word) AS word) FROM lexicon_edits
    WHERE word <> '' AND (edit_kind = 'drop' OR edit_kind = 'set' AND polarity BETWEEN -1 AND 1
        AND subjectivity BETWEEN 0 AND 1 AND intensity > 0 AND isfinite(intensity)))"""

APPLY_LEXICON_EDITS = f"""
WITH last_edits AS (
    SELECT * FROM {VALID_EDITS}
    QUALIFY row_number() OVER (PARTITION BY word ORDER BY edited_at DESC, edit_id DESC) = 1)
SELECT word, polarity, subjectivity, intensity, edit_id AS last_edit_id
FROM last_edits WHERE edit_kind = 'set'
UNION ALL
SELECT *, NULL FROM lexicon ANTI JOIN last_edits USING (word)"""


def _rescore_sql(scored_posts: str, lexicon: str) -> str:
    old_scores = f"(SELECT text, lang, polarity AS old, sentiment AS old_sentiment FROM {scored_posts})"
    return score_sql(old_scores, lexicon)


RESCORE_WITH_REVISED_LEXICON = f"""
SELECT old_sentiment, sentiment AS new_sentiment, count(*) AS posts,
       avg(old) AS avg_old_polarity, avg(polarity) AS avg_new_polarity
FROM {_rescore_sql(score_sql(LATEST_FETCHES), f'({APPLY_LEXICON_EDITS})')} GROUP BY 1, 2"""

COMPARE_WITH_RETIRED_SCORER = f"""
SELECT {LANGUAGE} AS lang, count(*) AS posts,
       count(*) FILTER (sentiment = old_sentiment) AS same_label,
       count(*) FILTER (list_sort([sentiment, old_sentiment]) = ['Negative', 'Positive'])
           AS opposite_label,
       avg(abs(polarity - old)) AS mean_abs_difference,
       CASE WHEN count(DISTINCT old) > 1 AND count(DISTINCT polarity) > 1
            THEN corr(old, polarity) END AS correlation
FROM {_rescore_sql(POSTS, 'lexicon')} WHERE text IS NOT NULL AND old IS NOT NULL GROUP BY 1"""

_SCORED_LABELED_POSTS = score_sql(
    f"(SELECT * FROM labeled_posts SEMI JOIN {LABELS} ON hand_label = label)"
)

EVALUATE_SCORER = f"""
SELECT * EXCLUDE (agreed, given), agreed / nullif(posts, 0) AS recall_score,
       agreed / nullif(given, 0) AS precision_score,
       2 * agreed / nullif(posts + given, 0) AS f1_score
FROM (SELECT label AS hand_label, count(*) FILTER (post.hand_label = label) AS posts,
             count(*) FILTER (post.hand_label = label AND sentiment = 'Positive') AS as_positive,
             count(*) FILTER (post.hand_label = label AND sentiment = 'Neutral') AS as_neutral,
             count(*) FILTER (post.hand_label = label AND sentiment = 'Negative') AS as_negative,
             count(*) FILTER (post.hand_label = label AND sentiment = label) AS agreed,
             count(*) FILTER (sentiment = label) AS given
      FROM {LABELS} LEFT JOIN {_SCORED_LABELED_POSTS} post ON label IN (post.hand_label, sentiment)
      GROUP BY label)"""

TUNE_LABEL_THRESHOLD = f"""
WITH trials AS (
    SELECT *, {label('polarity', '(step / 100)')} AS tried
    FROM (SELECT *, unnest(range(51)) AS step FROM {_SCORED_LABELED_POSTS}))
SELECT step::INT AS threshold_hundredths, count(*) FILTER (tried = 'Neutral') AS neutral,
       count(*) FILTER (tried = hand_label) AS correct,
       correct / nullif(count(tried), 0) AS accuracy,
       row_number() OVER (ORDER BY correct DESC, step) = 1 AS is_best
FROM range(51) steps(step) LEFT JOIN trials USING (step) GROUP BY step"""

SENTIMENT_DRIVERS = f"""{with_phrases(LATEST_FETCHES)}
SELECT word, count(*) AS phrases, count(*) FILTER (modified) AS modified,
       count(*) FILTER (negated) AS negated, count(DISTINCT row_id) AS posts,
       coalesce(sum(pull) FILTER (pull > 0), 0) AS upward,
       coalesce(sum(pull) FILTER (pull < 0), 0) AS downward
FROM (SELECT *, polarity / count(*) OVER (PARTITION BY row_id) AS pull FROM phrases) GROUP BY 1"""

LEXICON_COVERAGE = f"""
WITH tokens AS (SELECT post_id, unnest({TOKENS}) AS token FROM {LATEST_FETCHES})
SELECT * EXCLUDE (worded, covered), posts - worded AS empty_posts,
       worded - covered AS unscored_posts, covered / posts AS coverage
FROM (SELECT {LANGUAGE} AS lang, count(DISTINCT post_id) AS posts, count(token) AS tokens,
             count(word) AS known_tokens, count(DISTINCT word) AS words_used,
             count(DISTINCT post_id) FILTER (token IS NOT NULL) AS worded,
             count(DISTINCT post_id) FILTER (word IS NOT NULL) AS covered
      FROM {LATEST_FETCHES} LEFT JOIN tokens USING (post_id) LEFT JOIN lexicon ON word = token
      GROUP BY 1)"""

DISTINCTIVE_WORDS = f"""
WITH counts AS (
    SELECT sentiment, word, count(*) AS inside_posts,
           (sum(count(*)) OVER (PARTITION BY word) - count(*))::BIGINT AS outside_posts
    FROM (SELECT sentiment, unnest(list_distinct({TOKENS})) AS word FROM {POSTS})
         ANTI JOIN lexicon USING (word)
    GROUP BY 1, 2)
SELECT sentiment,
       row_number() OVER (PARTITION BY sentiment ORDER BY ratio DESC, inside_posts DESC, word)::INT
           AS position,
       * EXCLUDE (sentiment)
FROM (SELECT *, (inside_posts + 1) / (outside_posts + 1) AS ratio FROM counts)
QUALIFY position <= 50"""

_PROPAGATION_PASSES = "".join(f""",
values_{iteration + 1} AS MATERIALIZED (
    SELECT word, count(*) AS posts, avg(post_value) AS value
    FROM (SELECT word, polarity,
                 avg(coalesce(polarity, value)) OVER (PARTITION BY post_id) AS post_value
          FROM uses LEFT JOIN values_{iteration} USING (word))
    WHERE polarity IS NULL GROUP BY 1)""" for iteration in range(5))

GROW_LEXICON = f"""
WITH uses AS MATERIALIZED (
    SELECT post_id, word, polarity
    FROM (SELECT post_id, unnest(list_distinct({TOKENS})) AS word FROM {LATEST_FETCHES})
         LEFT JOIN lexicon USING (word)),
values_0 AS (SELECT DISTINCT word, 0 AS value FROM uses){_PROPAGATION_PASSES}
SELECT word, posts, value AS suggested_polarity FROM values_5 WHERE posts >= 5"""
