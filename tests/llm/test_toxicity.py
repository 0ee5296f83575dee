"""Tests for weak supervision on simulated labeling functions and held-out texts with synthetic insults."""

from statistics import fmean

import numpy as np
import pytest

from postpulse.llm.characters import TextNormalizer
from postpulse.llm.label_model import LabelModel
from postpulse.llm.toxicity import fit_toxicity_model, score_toxicity
from postpulse.llm.toxicity_voters import VOTERS, LabelingFunctions
from tests.llm.corpus import (
    TextGenerator,
    assert_extra_columns_preserved,
    documents,
    make_edge_case_documents,
)
from tests.support import make_df, collect_column

LABELS_SCHEMA = "doc_id BIGINT, label INT"

KNOWN_INSULTS = "idiot moron pathetic worthless scum trash".split()
# These words are made up, so they do not appear in any seed lexicon.
LOCAL_INSULTS = "blorg snarv quimp vrusk drazz plonx".split()


def generate_labeled_texts(seed, count, vocabularies):
    generator = TextGenerator(seed)
    for i in range(count):
        words = generator.words(generator.random.choice([10, 60, 200]))
        is_toxic = i % 5 == 0
        if is_toxic:
            words += generator.random.sample(generator.random.choice(vocabularies), 4)
            generator.random.shuffle(words)
        yield " ".join(words), int(is_toxic)


def scores(spark, model, samples):
    return collect_column(
        score_toxicity(documents(spark, enumerate(samples)), model), "score"
    )


@pytest.fixture(scope="module")
def model(spark):
    samples, labels = zip(
        *generate_labeled_texts(1, 800, [KNOWN_INSULTS, LOCAL_INSULTS])
    )
    docs = documents(spark, [*enumerate(samples), *make_edge_case_documents(-9)])
    label_rows = [
        *enumerate(labels[:300]),
        (0, 0),
        (-9, 0),
        (-1, 7),
        (-2, None),
        (None, 1),
    ]
    return fit_toxicity_model(
        docs, make_df(spark, LABELS_SCHEMA, label_rows), sample_per_class=400
    )


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    true_labels = (rng.random(40_000) < 0.2).astype(int)
    rates = np.array([[0.02, 0.05, 0.01, 0.03, 0.15], [0.8, 0.7, 0.5, 0.6, 0.4]])
    votes = (rng.random((len(true_labels), 5)) < rates[true_labels]).astype(int)
    votes = np.column_stack([votes, votes[:, 4], votes[:, 4]])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    label_model = LabelModel.fit(patterns, counts, np.full(len(patterns), np.nan))

    assert label_model.prior == pytest.approx(0.2, abs=0.01)
    assert np.allclose(label_model.firing_rates()[:, :5], rates, atol=0.025)
    assert (
        label_model.correlations()[4, 5] > 0.95
        and abs(label_model.correlations()[0, 1]) < 0.05
    )
    # Three copies of one low-accuracy labeling function must not count as independent evidence.
    assert label_model.posterior(np.array([[0, 0, 0, 0, 1, 1, 1]]))[0] < 0.05


@pytest.mark.parametrize(
    "text, firing",
    [
        ("A classic assessment of Scunthorpe, blorg.", set()),
        ("You're such a LIAR! Shut up.", {"accusation", "hostility", "dense"}),
        (
            "idiotic, idiotic trash",
            {"name_calling", "dehumanizing", "two_words", "dense"},
        ),
        ("f*ck", {"masked_swearing"}),
    ],
)
def test_labeling_functions_match_words_stems_and_phrases(text, firing):
    # The abusive texts are synthetic test data.
    votes = LabelingFunctions(["blorg*"])(TextNormalizer().text(text))
    assert {name for bit, name in enumerate(VOTERS) if votes >> bit & 1} == firing


def test_held_out_texts_are_classified_accurately(spark, model):
    samples, labels = zip(
        *generate_labeled_texts(2, 300, [KNOWN_INSULTS, LOCAL_INSULTS])
    )
    flagged = [score >= 0.3 for score in scores(spark, model, samples)]
    assert fmean(flag for flag, label in zip(flagged, labels) if label) >= 0.95
    assert fmean(flag for flag, label in zip(flagged, labels) if not label) <= 0.01


def test_detects_toxicity_at_end_of_long_text(spark, model):
    prose = TextGenerator(3).prose(3_000)
    clean_score, toxic_score = scores(
        spark, model, [prose, f"{prose} {' '.join(KNOWN_INSULTS)}"]
    )
    assert clean_score < 0.3 <= toxic_score


def test_edge_case_rows_get_low_scores(spark, model):
    rows = score_toxicity(
        documents(spark, make_edge_case_documents(0)), model
    ).collect()
    assert all(0 <= row.score < 0.3 for row in rows)
    assert rows[0].score == rows[1].score and rows[4] == rows[5]
    assert_extra_columns_preserved(rows)
    assert scores(spark, model, []) == []


def test_classifier_learns_out_of_lexicon_terms_without_labels(spark):
    samples, _ = zip(*generate_labeled_texts(4, 500, [[*KNOWN_INSULTS, "blorg"]]))
    fitted_model = fit_toxicity_model(
        documents(spark, enumerate(samples)), make_df(spark, LABELS_SCHEMA, [])
    )
    assert "blorg" in fitted_model.terms
    clean_score, toxic_score = scores(
        spark, fitted_model, ["a fine day", "worthless blorg idiot scum"]
    )
    assert clean_score < 0.3 <= toxic_score


def test_model_without_training_data_returns_neutral_scores(spark):
    empty_model = fit_toxicity_model(
        documents(spark, []), make_df(spark, LABELS_SCHEMA, [])
    )
    assert scores(spark, empty_model, ["any text", None]) == [0.5, 0.5]
