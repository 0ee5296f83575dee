"""Tests for language identification on held-out texts in synthetic languages."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from postpulse.llm.language_id import (
    UNDETERMINED,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpus import (
    SYLLABLES,
    TextGenerator,
    assert_extra_columns_preserved,
    documents,
    make_edge_case_documents,
)

# One language is also written in a second script, which a single centroid would model poorly.
SECOND_SCRIPT = str.maketrans("aehikmnorstuwyz", "аехикмнорстувйз")


@pytest.fixture(scope="module")
def model(spark):
    generator = TextGenerator(1)
    lengths = 12 * [2, 5, 15, 50, 200]
    rows = [
        (None, generator.prose(size, lang), lang)
        for lang in SYLLABLES
        for size in lengths
    ]
    rows += [
        (1, generator.prose(size, "ka").translate(SECOND_SCRIPT), "ka")
        for size in lengths[:20]
    ]
    return fit_language_model(
        documents(spark, [*rows, *make_edge_case_documents(0)]), sample_per_language=70
    )


def identify_sample_languages(spark, model, samples):
    return identify_languages(documents(spark, enumerate(samples)), model).collect()


def test_held_out_texts_are_identified_and_accepted(spark, model):
    generator = TextGenerator(2)
    cases = [
        (generator.prose(size, lang), lang)
        for lang in SYLLABLES
        for size in 10 * [3, 20, 900]
    ]
    cases += [(generator.prose(30, "ka").translate(SECOND_SCRIPT).upper(), "ka")]
    rows = identify_sample_languages(spark, model, [text for text, _ in cases])
    assert [(row.lang_pred, row.rejected) for row in rows] == [
        (lang, False) for _, lang in cases
    ]
    assert all(0 < row.score <= 1 for row in rows)


def test_each_language_has_multiple_unit_norm_centroids(model):
    assert all(model.languages.count(lang) > 1 for lang in SYLLABLES)
    assert np.allclose(np.linalg.norm(model.centroids, axis=0), 1, atol=1e-3)


def test_unknown_languages_are_rejected(spark, model):
    unknown_texts = [
        "Η γρήγορη καφέ αλεπού πηδάει πάνω από τον τεμπέλη σκύλο κάθε πρωί στο χωριό",
        "明日の東京は晴れのち曇りで、夕方からは雨が降るかもしれません。傘をお持ちください。",
    ]
    rows = identify_sample_languages(spark, model, unknown_texts)
    assert all(row.rejected and row.lang_pred in SYLLABLES for row in rows)


def test_prediction_reflects_whole_text_not_just_prefix(spark, model):
    generator = TextGenerator(3)
    [row] = identify_sample_languages(
        spark, model, [f"{generator.prose(300, 'ka')} {generator.prose(30_000, 'sz')}"]
    )
    assert row.lang_pred == "sz"


def test_texts_without_letters_are_undetermined(spark, model):
    rows = identify_sample_languages(spark, model, [None, "", " 12 + 3 = ½ 😀", "́"])
    assert {(row.lang_pred, row.score, row.rejected) for row in rows} == {
        (UNDETERMINED, 0, True)
    }


def test_handles_edge_case_rows_and_invalid_utf8(spark, model):
    # Append an invalid UTF-8 byte to simulate corruption.
    corrupt_text = F.concat("text", F.lit(b"\xff").cast("string"))
    docs = documents(spark, make_edge_case_documents(0)).withColumns(
        {"text": corrupt_text, "score": F.lit("old")}
    )
    rows = identify_languages(docs, model).drop("text").collect()
    assert [row.lang_pred for row in rows] == [
        *3 * [UNDETERMINED],
        *5 * ["th"],
        UNDETERMINED,
    ]
    assert rows[4] == rows[5]
    assert_extra_columns_preserved(rows)


def test_model_without_training_data_rejects_no_language(spark):
    empty_model = fit_language_model(documents(spark, []))
    [row] = identify_sample_languages(spark, empty_model, ["words"])
    assert (row.lang_pred, row.score, row.rejected) == (UNDETERMINED, 0, False)
    assert identify_sample_languages(spark, empty_model, []) == []
