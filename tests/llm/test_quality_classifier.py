import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents,
    create_numbered_documents,
    random_text,
)
from tillmark.llm import quality_classifier
from tillmark.llm.boosting import BoostingParams, fit_boosted_trees
from tillmark.llm.chunks import Chunk
from tillmark.llm.quality_classifier import fit_quality_classifier, score_quality
from tillmark.llm.text_statistics import STATISTICS, text_statistics
from tillmark.runtime import create_local_df

# Synthetic corruptions used to generate low-quality texts.
TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", "$$ "),
    lambda text: f"{text[:40]} " * 9,
]


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    clean_texts = [random_text(rng, rng.randint(20, 200)) for _ in range(400)]
    return [
        text if i % 2 else rng.choice(TEXT_CORRUPTIONS)(text)
        for i, text in enumerate(clean_texts)
    ]


@pytest.fixture(scope="module")
def model(spark, texts):
    label_rows = [(i, i % 2) for i in range(300)] + [
        (0, 0),
        (None, 1),
        (301, None),
        (9999, 1),
    ]
    return fit_quality_classifier(
        create_numbered_documents(spark, texts), labels(spark, label_rows)
    )


def test_accuracy_on_held_out_texts(spark, texts, model):
    scores = collect_by_id(
        score_quality(create_numbered_documents(spark, texts), model)
    )
    assert sum((scores[i].score > 0.5) == i % 2 for i in range(300, 400)) >= 98


def test_trailing_spam_lowers_score_of_long_text(spark, texts, model):
    scores = collect_by_id(
        score_quality(
            create_numbered_documents(
                spark, [texts[1], texts[1] + " BUY$$ NOW$$" * 90_000]
            ),
            model,
        )
    )
    assert scores[1].score < 0.5 < scores[0].score


def test_scores_edge_case_rows(spark, model):
    rows = [(None, text, "old") for text in EDGE_CASE_TEXTS * 2]
    scored_rows = score_quality(
        create_documents(spark, rows, "score string"), model
    ).collect()
    scores = {row.text: row.score for row in scored_rows}
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score == scores[row.text] <= 1 for row in scored_rows
    )
    assert scores[None] == scores[""]


def test_sample_is_bounded_and_independent_of_partitioning(spark, texts, monkeypatch):
    monkeypatch.setattr(
        quality_classifier, "fit_boosted_trees", lambda features, *_: features
    )
    docs = create_numbered_documents(spark, texts)
    labels_df = labels(spark, [(i, i % 2) for i in range(400)])
    sample, repartitioned_sample = (
        fit_quality_classifier(df, labels_df, max_rows=50)
        for df in (docs, docs.union(docs).repartition(5))
    )
    assert (
        sample.shape == (50, len(STATISTICS)) and (sample == repartitioned_sample).all()
    )


def test_empty_tables(spark, model):
    untrained_model = fit_quality_classifier(
        create_documents(spark, []), labels(spark, [])
    )
    assert (
        score_quality(create_numbered_documents(spark, ["some text"]), untrained_model)
        .first()
        .score
        == 0.5
    )
    assert score_quality(create_documents(spark, []), model).collect() == []


def test_text_statistics_match_known_values_regardless_of_adjacent_texts():
    text = "Go go é!\nGo go é!\n#1"
    single_stats, batch_stats = text_statistics(
        Chunk(pa.array([text]))
    ), text_statistics(Chunk(pa.array(["go", text, None, "#1"])))
    actual = dict(zip(STATISTICS, single_stats[0], strict=True))
    expected = {
        "chars": 20,
        "words": 7,
        "lines": 3,
        "stutter_share": 2 / 7,
        "repeated_line_share": 1 / 3,
    }
    expected |= {
        "repeated_1gram_share": 4 / 7,
        "repeated_2gram_share": 2 / 6,
        "upper_share": 0.1,
        "space_share": 0.3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert (batch_stats[1] == single_stats[0]).all() and not batch_stats[2].any()


def test_trees_learn_interaction_and_vectorized_traversal_matches_recursive():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(3000, 4))
    targets = (features[:, 0] > 0.3) ^ (features[:, 2] > -0.5)
    model = fit_boosted_trees(
        features[:2500], targets[:2500].astype(float), BoostingParams(trees=30, depth=3)
    )
    assert (
        (model.probabilities(features[2500:]) > 0.5) == targets[2500:]
    ).mean() > 0.97

    def get_leaf_value(row, tree, node=0):
        if node >= 7:
            return model.leaves[tree, node - 7]
        return get_leaf_value(
            row,
            tree,
            2 * node
            + (
                2
                if row[model.features[tree, node]] > model.thresholds[tree, node]
                else 1
            ),
        )

    margins = np.array(
        [
            model.base + sum(get_leaf_value(row, tree) for tree in range(30))
            for row in features[:50]
        ]
    )
    assert model.probabilities(features[:50]) == pytest.approx(
        1 / (1 + np.exp(-margins))
    )
