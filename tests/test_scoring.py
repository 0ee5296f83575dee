"""Tests for lexicon scoring and labeling, lexicon edits and external scorers."""

import math
import random
from statistics import fmean

import pytest
from pyspark.errors import PythonException

from postpulse import schemas
from postpulse.functions.labels import LABELS, classify_polarity
from postpulse.operators.lexicon_edits import (
    rejected_edits,
    revise_lexicon,
    score_as_of,
)
from postpulse.operators.outside_scorer import score_with
from postpulse.operators.scoring import Lexicon, enrich, score
from postpulse.plans import scoring, scoring_sql
from postpulse.session import INLINE_BYTES, session_settings
from postpulse.sources.english import english_lexicon
from tests.support import (
    WORDS,
    assert_matches_sql,
    assert_rows,
    at,
    make_df,
    collect_rows,
    texts,
    collect_column,
    write_tables,
)

# Expected values were computed by hand from the test lexicon.
SCORING_CASES = [
    ("I love this great release", 0.625, 0.6875, "Positive"),
    ("A very good result!", 0.75, 0.75, "Positive"),
    ("really very good", 0.75, 0.75, "Positive"),
    ("very", 0.125, 0.25, "Positive"),
    ("This is not good", -0.25, 0.5, "Negative"),
    ("Not a bad start", 0.25, 0.625, "Positive"),
    ("not so bad", -0.5, 0.625, "Negative"),
    ("not very great", -0.5, 1.0, "Negative"),
    ("I don't love the layout", 0.5, 0.625, "Positive"),
    ("Good idea but bad timing", 0.0, 0.5625, "Neutral"),
    ("#fail @good https://great.example", -0.5, 0.25, "Negative"),
    ("okay okay okay", 0.1, 0.25, "Neutral"),
    ("Meh.", -0.1, 0.25, "Neutral"),
    ("word " * 20_000 + "terrible", -1.0, 1.0, "Negative"),
    ("Meeting moved to Tuesday", 0.0, 0.0, "Neutral"),
    ("", 0.0, 0.0, "Neutral"),
    (None, 0.0, 0.0, "Neutral"),
]


@pytest.fixture
def posts(spark):
    return texts(spark, [row[0] for row in SCORING_CASES])


@pytest.fixture
def words(spark):
    return make_df(spark, schemas.LEXICON, WORDS)


@pytest.fixture
def joined_lexicon(spark, words):
    with session_settings(spark, {INLINE_BYTES.key: 0}):
        return Lexicon(words)


def test_scores_follow_phrase_rules(posts, lexicon):
    assert_rows(score(posts, lexicon), SCORING_CASES)
    assert_rows(enrich(posts, lexicon).drop("cleaned_text"), SCORING_CASES)


def test_scores_are_available_as_column_expression(posts, lexicon):
    actual = posts.select("text", lexicon.scores("text").alias("scores")).select(
        "text", "scores.*"
    )
    assert_rows(actual, [row[:3] for row in SCORING_CASES])


@pytest.mark.usefixtures("as_if_huge")
def test_joined_lexicon_matches_inline_scores(posts, joined_lexicon):
    assert_rows(score(posts.union(posts), joined_lexicon), SCORING_CASES * 2)


@pytest.mark.parametrize("inline_bytes", [0, INLINE_BYTES.default])
@pytest.mark.parametrize(
    "entry",
    [
        ("new", None, 0.5, 1.0),
        ("new", 1.5, 0.5, 1.0),
        ("new", 0.5, -0.1, 1.0),
        ("new", 0.5, 0.5, math.nan),
        (None, 0.5, 0.5, 1.0),
        WORDS[0],
    ],
)
def test_lexicon_rejects_invalid_entry(spark, entry, inline_bytes):
    with session_settings(spark, {INLINE_BYTES.key: inline_bytes}):
        with pytest.raises(ValueError, match=repr(entry[0])):
            Lexicon(make_df(spark, schemas.LEXICON, [*WORDS, entry]))


def test_random_text_scores_match_reference_sql(spark, tmp_path):
    # Include a negator that is also a modifier, and a one-character token with its own polarity.
    lexicon_rows = [*WORDS, ("never", -0.2, 0.1, 2.0), ("x", 0.3, 0.9, 1.0)]
    vocabulary = [*(row[0] for row in lexicon_rows), "not", "no", "a", "the"]
    rng = random.Random(1)
    search_rows = [
        {
            "post_id": n,
            "text": " ".join(rng.choices(vocabulary, k=n % 9)),
            "fetched_at": at(),
        }
        for n in range(3_000)
    ]
    data_dir = write_tables(tmp_path, search_results=search_rows, lexicon=lexicon_rows)
    assert_matches_sql(
        scoring.score_posts(spark, data_dir), scoring_sql.SCORE_POSTS, data_dir
    )


def test_negators_and_neutral_threshold_are_configurable(spark, words):
    posts = texts(spark, ["I don't love it", "not good"])
    scored = score(posts, Lexicon(words, negators=["dont"]), threshold=0.25)
    assert_rows(
        scored.select("polarity", "sentiment"), [(-0.25, "Neutral"), (0.5, "Positive")]
    )


def test_boundary_and_missing_polarities_are_neutral(spark):
    polarities = make_df(
        spark, "p DOUBLE", zip([0.100001, 0.1, -0.1, math.nan, None, -0.100001])
    )
    assert collect_column(polarities, classify_polarity("p")) == [
        "Positive",
        *["Neutral"] * 4,
        "Negative",
    ]


def test_english_lexicon_handles_inflections_and_contractions(spark):
    expected = {
        "She happily recommends it": "Positive",
        "The app keeps crashing, two nightmares in a row": "Negative",
        "I don't enjoy this": "Negative",
        "It wasn't bad": "Positive",
        "The latest schedule comes later": "Neutral",
    }
    scored = score(texts(spark, expected), english_lexicon(spark))
    assert collect_column(scored, "sentiment") == [*expected.values()]


def test_english_lexicon_agrees_with_hand_labels(spark, large_dir):
    rows = (
        scoring.score_with_default_scorer(spark, large_dir)
        .filter("lang = 'en'")
        .collect()
    )
    hits = [
        [row.sentiment == label for row in rows if row.hand_label == label]
        for label in LABELS
    ]
    assert fmean(sum(hits, [])) >= 0.7
    assert min(map(fmean, hits)) >= 0.55


def test_invalid_edits_are_rejected_with_reason(spark, words):
    invalid_edits = {
        "no_word": (1, "drop", "", None, None, None, at()),
        "unknown_kind": (2, None, "good", 0.1, 0.1, 1.0, at()),
        "bad_polarity": (3, "set", "good", math.nan, 0.1, 1.0, at()),
        "bad_subjectivity": (4, "set", "good", 0.1, None, 1.0, at()),
        "bad_intensity": (5, "set", "good", 0.1, 0.1, 0.0, at()),
    }
    edits = make_df(spark, schemas.LEXICON_EDIT, invalid_edits.values())
    assert collect_column(rejected_edits(edits), "reason") == list(invalid_edits)
    assert_rows(revise_lexicon(words, edits), [(*row, None) for row in WORDS])


def test_lexicon_merge_applies_latest_edit_and_is_idempotent(spark, words):
    edits = make_df(
        spark,
        schemas.LEXICON_EDIT,
        [
            (9, "drop", "good", None, None, None, at(1)),
            (2, "set", "GOOD", 0.9, 0.8, 1.0, at(2)),
            (1, "drop", "good", None, None, None, at(2)),
            (3, "drop", "bad", None, None, None, at(2)),
        ],
    )
    revised = revise_lexicon(words, edits)
    assert_rows(revised.filter("word IN ('good', 'bad')"), [("good", 0.9, 0.8, 1.0, 2)])
    assert_rows(revise_lexicon(revised, edits), collect_rows(revised))


def test_edit_takes_effect_at_its_exact_timestamp(spark, words):
    changes = [
        (1, "set", "good", -0.4, 1.0, 1.0, at(1)),
        (2, "drop", "very", *[None] * 3, at(2)),
    ]
    times = [at(1, microseconds=-1), at(1), at(2)]
    posts = make_df(
        spark, "text STRING, time TIMESTAMP", [("very good", time) for time in times]
    )
    scored = score_as_of(
        posts, words, make_df(spark, schemas.LEXICON_EDIT, changes), "time"
    )
    assert collect_column(scored, "polarity") == [0.75, -0.6, -0.4]


def test_external_scorer_failure_falls_back_to_neutral(spark):
    stub_scores = {
        "fine": (0.5, 0.25),
        "wild": (-7, 7),
        "odd": (math.nan, 0.5),
        "half": (0.5,),
    }
    posts = texts(spark, ["#fine!", "fine", "wild", "odd", "half", "unheard of", None])
    assert collect_rows(
        score_with(posts, lambda: stub_scores.__getitem__).drop("text")
    ) == [
        ("fine", 0.5, 0.25, "Positive", False),
        ("fine", 0.5, 0.25, "Positive", False),
        ("wild", -1.0, 1.0, "Negative", False),
        ("odd", 0.0, 0.0, "Neutral", True),
        ("half", 0.0, 0.0, "Neutral", True),
        ("unheard of", 0.0, 0.0, "Neutral", True),
        (None, 0.0, 0.0, "Neutral", False),
    ]


def test_external_scorer_load_error_fails_job(spark):
    with pytest.raises(PythonException, match="ZeroDivisionError"):
        score_with(texts(spark, ["fine"]), lambda: 1 / 0).collect()


def test_example_scorer_covers_every_fetched_row(spark, odd_dir):
    rows = scoring.score_with_outside_scorer(spark, odd_dir).collect()
    assert len(rows) == spark.read.parquet(f"{odd_dir}/search_results.parquet").count()
    assert all(row.scorer_failed == (row.cleaned_text == "") for row in rows)
    assert {row.sentiment for row in rows} == {"Positive", "Neutral", "Negative"}
