"""Shared DuckDB SQL fragments for the jobs' reference queries.

The reference SQL defines each job's expected output as simply as possible. It is not meant to
scale and shares no logic with the Spark code. The tests compare the two.
"""

WORD_CHARS = r"\p{L}\p{N}_"
SPACE_CHARS = r"\p{Z}\x09-\x0D\x1C-\x1F\x85"
LINK_PATTERN = rf"(?:https?://|www\.)[^{SPACE_CHARS}]+"

COUNTS = """
    count(*) FILTER (sentiment = 'Positive') AS positive,
    count(*) FILTER (sentiment = 'Neutral') AS neutral,
    count(*) FILTER (sentiment = 'Negative') AS negative"""
SENTIMENT_AGGREGATES = f"count(*) AS posts, {COUNTS}, avg(polarity) AS avg_polarity"
MEANS = "avg(polarity) AS avg_polarity, avg(subjectivity) AS avg_subjectivity"
DOMINANT_LABEL = """
    CASE greatest(positive, neutral, negative)
        WHEN 0 THEN 'N/A' WHEN negative THEN 'Negative' WHEN neutral THEN 'Neutral'
        ELSE 'Positive' END AS dominant_sentiment"""
METRICS = f"""
    count(*) AS total_posts, coalesce(avg(polarity), 0) AS avg_polarity,
    coalesce(avg(subjectivity), 0) AS avg_subjectivity, {COUNTS}, {DOMINANT_LABEL}"""
LANGUAGE = "coalesce(nullif(lower(lang), ''), 'und')"
POST_FIELDS = "id, text, created_at, author_id, lang, timestamp"
LABELS = (
    "(VALUES ('Positive', 1), ('Neutral', 2), ('Negative', 3)) labels(label, position)"
)


def label(polarity: str, threshold: str = "0.1::DOUBLE") -> str:
    """Return SQL that maps a polarity score to a sentiment label."""
    return f"""CASE WHEN {polarity} > {threshold} THEN 'Positive'
                    WHEN {polarity} < -{threshold} THEN 'Negative' ELSE 'Neutral' END"""


def to_utc(timestamp: str) -> str:
    """Return SQL that converts a timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def clean_text_sql(text: str) -> str:
    """Return SQL that strips links, mentions, RT markers, symbols and surrounding whitespace."""
    trim_pattern = f"^[{SPACE_CHARS}]+|[{SPACE_CHARS}]+$"
    for pattern in (
        LINK_PATTERN,
        f"@[{WORD_CHARS}]+",
        "#",
        f"RT[{SPACE_CHARS}]+",
        f"[^{WORD_CHARS}{SPACE_CHARS}]",
        trim_pattern,
    ):
        text = f"regexp_replace({text}, '{pattern}', '', 'g')"
    return text


TOKENS = f"regexp_extract_all(lower({clean_text_sql('text')}), '[^{SPACE_CHARS}]+')"


def extract_prefixed_words(prefix: str) -> str:
    """Return SQL that extracts lowercased words following a word-initial prefix in ``text``."""
    matches = f"""regexp_extract_all(
        regexp_replace(text, '{LINK_PATTERN}', '', 'g'), '{prefix}?[{WORD_CHARS}]+(?:{prefix}[{WORD_CHARS}]+)*')"""
    return f"[lower(split_part(chain, '{prefix}', 2)) FOR chain IN {matches} IF chain[1] = '{prefix}']"


HOSTS = rf"""[
    regexp_replace(lower(regexp_replace(link, '^https?://', '')), '^www\.|[/?#:].*', '', 'g')
    FOR link IN regexp_extract_all(text, '{LINK_PATTERN}')]"""

EVENT_TIME = rf"""
    CASE WHEN regexp_full_match(created_at,
        '\d{{4}}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{{1,6}})?(Z|[+-]\d\d:\d\d)')
    THEN {to_utc('try_cast(created_at AS TIMESTAMPTZ)')} END AS event_time"""

FETCHES = f"""(
    SELECT * REPLACE ({to_utc('created_at')} AS created_at, {to_utc('fetched_at')} AS fetched_at)
    FROM search_results)"""

LATEST_FETCHES = f"""(
    SELECT * FROM {FETCHES}
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1)"""

ARCHIVE = f"""(
    SELECT *, {label('polarity')} AS sentiment, {EVENT_TIME}
    FROM (SELECT * REPLACE (IF(isnan(timestamp), NULL, timestamp) AS timestamp,
                            IF(isnan(polarity), NULL, polarity) AS polarity,
                            IF(isnan(subjectivity), NULL, subjectivity) AS subjectivity)
          FROM post_archive))"""

POSTS = f"""(
    SELECT *, IF(id IS NULL, 1, count(*) OVER (PARTITION BY id)) AS deliveries
    FROM {ARCHIVE}
    QUALIFY id IS NULL OR 1 = row_number() OVER (
        PARTITION BY id
        ORDER BY timestamp, text, created_at, author_id, lang, polarity, subjectivity))"""

DATED_POSTS = (
    f"(SELECT *, event_time::DATE AS day FROM {POSTS} WHERE event_time IS NOT NULL)"
)

ACCOUNT_NAMES = """(
    SELECT lower(username) AS name, author_id AS account_id, followers_count FROM accounts
    QUALIFY author_id = min(author_id) OVER (PARTITION BY lower(username)))"""


def json_object_or_null(text: str) -> str:
    """Return SQL that evaluates to the text if it is a JSON object, and to null otherwise."""
    return f"CASE WHEN try(json_type({text})) = 'OBJECT' THEN {text} END"


# Avoid decode()'s lenient mode, which also drops valid bytes that follow an invalid one.
_BYTE_SEQUENCE = "[CD].(?:[89AB].)?|E.(?:[89AB].){0,2}|F.(?:[89AB].){0,3}|.."
_PAYLOAD_TEXT = f"""coalesce(try(decode(payload)), array_to_string([
    coalesce(try(decode(unhex(bytes))), '\N{REPLACEMENT CHARACTER}')
    FOR bytes IN regexp_extract_all(hex(payload), '{_BYTE_SEQUENCE}')], ''))"""

MESSAGES = f"""(
    SELECT *, {EVENT_TIME} FROM (
        SELECT partition_no, msg_offset, {to_utc('broker_time')} AS broker_time, payload, body,
               body ->> 'id' AS id, body ->> 'text' AS text, body ->> 'created_at' AS created_at,
               body ->> 'author_id' AS author_id, body ->> 'lang' AS lang,
               CASE WHEN json_type(body, 'timestamp') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                    THEN (body ->> 'timestamp')::DOUBLE END AS timestamp
        FROM (SELECT *, {json_object_or_null(_PAYLOAD_TEXT)} AS body FROM topic_messages)))"""

LINES = f"""(
    SELECT body ->> 'text' AS text, body ->> 'created_at' AS created_at,
           epoch_us(received_at) / 1e6 AS timestamp
    FROM (SELECT received_at, {json_object_or_null('json_line')} AS body FROM socket_lines))"""


def with_phrases(
    posts: str, lexicon: str = "lexicon", join_condition: str = "true"
) -> str:
    """Build CTEs for ``numbered`` posts and their scored ``phrases``, joinable on ``row_id``."""
    negators = "('no', 'not', 'never')"
    return f"""
    WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM {posts}),
    tokens AS (
        SELECT *, unnest(words) AS token, generate_subscripts(words, 1) AS place
        FROM (SELECT *, {TOKENS} AS words FROM numbered)),
    neighbors AS (
        SELECT row_id, entry.word, entry.polarity, entry.subjectivity, entry.intensity,
               lead(entry.word) OVER post AS next_word,
               coalesce(lag(entry.intensity) OVER post, 1) AS scale,
               [lag(token, 1) OVER post, lag(token, 2) OVER post, lag(token, 3) OVER post] AS back
        FROM tokens LEFT JOIN {lexicon} entry ON entry.word = token AND {join_condition}
        WINDOW post AS (PARTITION BY row_id ORDER BY place)),
    heads AS (
        SELECT *, scale <> 1 AS modified, IF(modified, 2, 1) AS gap,
               coalesce(back[gap] IN {negators}
                        OR length(back[gap]) = 1 AND back[gap + 1] IN {negators}, false) AS negated
        FROM neighbors WHERE word IS NOT NULL AND (intensity = 1 OR next_word IS NULL)),
    phrases AS (
        SELECT row_id, word, modified, negated,
               greatest(-1, least(1, polarity * scale)) * IF(negated, -0.5, 1) AS polarity,
               greatest(0, least(1, subjectivity * scale)) AS subjectivity
        FROM heads)"""


def score_sql(
    posts: str, lexicon: str = "lexicon", join_condition: str = "true"
) -> str:
    """Return a subquery that scores each post's ``text`` and adds its sentiment label."""
    return f"""({with_phrases(posts, lexicon, join_condition)}
    SELECT *, {label('polarity')} AS sentiment FROM (
        SELECT numbered.* EXCLUDE (row_id), coalesce(round(avg_polarity, 6), 0) AS polarity,
               coalesce(round(avg_subjectivity, 6), 0) AS subjectivity
        FROM numbered LEFT JOIN (SELECT row_id, {MEANS} FROM phrases GROUP BY 1) USING (row_id)))"""


SCORED_MESSAGES = score_sql(MESSAGES)


def by_topic(posts: str) -> str:
    """Return a subquery with one row per post and ``topic``, listing the matched ``term_ids``."""
    return f"""(
    WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM {posts}),
    candidates AS MATERIALIZED (
        SELECT row_id, term_id, topic, string_split(' ' || lower(text) || ' ', '') AS characters,
               string_split(lower(keyword), '') AS wanted
        FROM numbered JOIN tracked_terms term ON contains(lower(text), lower(keyword))
        WHERE keyword <> '' AND (coalesce(term.lang, '') = '' OR term.lang = numbered.lang)),
    places AS (SELECT *, unnest(range(2, len(characters))) AS place FROM candidates),
    matches AS (
        SELECT row_id, topic, list(DISTINCT term_id) AS term_ids FROM places
        WHERE CASE WHEN characters[place] = wanted[1] THEN
            characters[place:place + len(wanted) - 1] = wanted AND NOT regexp_matches(
                characters[place - 1] || characters[place + len(wanted)], '[{WORD_CHARS}]') END
        GROUP BY ALL)
    SELECT * EXCLUDE (row_id) FROM numbered JOIN matches USING (row_id))"""


def assign_windows(posts: str, slide_minutes: int) -> str:
    """Return a subquery with one row per post and one-hour window containing its ``event_time``."""
    return f"""(
    SELECT *, window_start + INTERVAL 1 HOUR AS window_end FROM (
        SELECT *, time_bucket(INTERVAL {slide_minutes} MINUTE, event_time)
                  - to_minutes(unnest(range(0, 60, {slide_minutes}))) AS window_start
        FROM {posts} WHERE event_time IS NOT NULL))"""
