import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents,
    create_numbered_documents,
)
from tillmark.llm.chunks import Chunk
from tillmark.llm.language_id import (
    fit_language_model,
    identify_language,
    ngram_profiles,
)
from tillmark.llm.svm import fit_linear_svm, vote_one_vs_one

# Synthetic languages. Those in the same family share most of their syllables.
SYLLABLES = {
    "de": "en ge st er ung sch".split(),
    "nl": "en ge st er ij aa".split(),
    "en": "en ge st er th ing".split(),
    "es": "la que os ta ción ñ".split(),
    "pt": "la que os ta ção nh".split(),
    "xx": "ко ми ра ту же".split(),
}


def generate_text(rng, language, num_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(0)
    languages = ["en"] * 400 + list(SYLLABLES) * 30
    rows = [
        (i, generate_text(rng, language, 30), language)
        for i, language in enumerate(languages)
    ]
    rows += [
        rows[0],
        (None, "gest", "en"),
        (900, None, "fi"),
        (901, "123", "fi"),
        (902, "ijaa", None),
    ]
    return create_documents(spark, rows, "lang string")


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training, max_rows=60)


def test_groups_languages_by_family_with_one_svm_per_pair(model):
    assert model.families == [("de", "en", "nl"), ("es", "pt"), ("xx",)]
    assert [len(weights) for weights in (model.between, *model.within)] == [3, 3, 1, 0]


def test_accuracy_on_held_out_texts(spark, model):
    rng = random.Random(1)
    languages = list(SYLLABLES) * 40
    predictions = collect_by_id(
        identify_language(
            create_numbered_documents(
                spark,
                [generate_text(rng, language, 15).upper() for language in languages],
            ),
            model,
        )
    )
    assert sum(
        predictions[i].lang_pred == language for i, language in enumerate(languages)
    ) >= 0.98 * len(languages)
    assert all(0 <= row.score <= 1 for row in predictions.values())


def test_classifies_long_text_without_truncation(spark, model):
    rng = random.Random(2)
    text = f"{generate_text(rng, 'es', 3000)} {generate_text(rng, 'nl', 150_000)}"
    assert (
        identify_language(create_numbered_documents(spark, [text]), model)
        .first()
        .lang_pred
        == "nl"
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12 + 3 😀", "字", "字"]
    rows = identify_language(
        create_documents(spark, [(None, text, 1) for text in texts], "lang_pred int"),
        model,
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            row.lang_pred in SYLLABLES
            if has_letter
            else (row.lang_pred, row.score) == ("und", 0)
        )


def test_fit_is_independent_of_partitioning(training, model):
    assert (
        fit_language_model(training.repartition(7), max_rows=60).between
        == model.between
    ).all()


def test_handles_single_language_and_empty_input(spark, model):
    for rows, expected in [([], "und"), ([(1, "words", "en")], "en")]:
        small_model = fit_language_model(create_documents(spark, rows, "lang string"))
        assert (
            identify_language(create_numbered_documents(spark, ["text"]), small_model)
            .first()
            .lang_pred
            == expected
        )
    assert identify_language(create_documents(spark, []), model).collect() == []


def test_ngram_profile_is_independent_of_adjacent_texts():
    texts = ["a", "", "Straße und", None, "b"]
    individual_profiles = [
        ngram_profiles(Chunk(pa.array([text], pa.string())))[0] for text in texts
    ]
    assert (ngram_profiles(Chunk(pa.array(texts))) == individual_profiles).all()


def test_svm_converges_to_minimum_loss():
    rng = np.random.default_rng(0)
    labels = np.repeat([1, -1], [150, 50])
    features = rng.normal(size=(200, 5)) + labels[:, None]
    weights = fit_linear_svm(features, labels, cost=10)
    weighted_slack = np.maximum(1 - labels * (features @ weights), 0) * np.where(
        labels > 0, 10 / 150, 10 / 50
    )
    assert weights == pytest.approx(2 * (weighted_slack * labels) @ features, abs=0.02)


def test_one_vs_one_breaks_ties_by_largest_minimum_margin():
    predictions, margins = vote_one_vs_one(
        np.array([[1.0, -0.5, 2.0], [0.0, 0.0, 0.0], [-1.0, 3.0, 0.25]]), 3
    )
    assert predictions.tolist() == [0, 0, 1] and margins.tolist() == [-0.5, 0.0, 0.25]
