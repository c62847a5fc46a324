"""Test classifier gradients, held-out accuracy, fairness, dirty input and model persistence."""

import math
import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from rowcast.llm.fitting import SparseRows
from rowcast.llm.gru import PADDING, ByteGru
from rowcast.llm.language_id import (
    LanguageModel,
    LanguageTrainingConfig,
    fit_language_model,
)
from rowcast.llm.quality import QualityModel, fit_ordinal, fit_quality_model
from rowcast.llm.toxicity import (
    IdentitySwapper,
    ToxicityModel,
    ToxicityTrainingConfig,
    fit_toxicity_model,
)
from rowcast.reports import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    make_dirty_corpus,
)

LANGUAGE_SCHEMA = "doc_id long, text string, lang string"
FAST_TRAINING = LanguageTrainingConfig(n_steps=80, batch_size=32)


def generate_language_text(lang: str, seed: int, n_words: int = 30) -> str:
    """Generate text in one of two synthetic languages that differ only in letter order."""
    words = random.Random(seed).choices(
        ["ab", "bc", "cé", "abc", "bcé", "abcé"], k=n_words
    )
    return " ".join(word if lang == "up" else word[::-1] for word in words)


def test_backpropagation_through_time_matches_numerical_gradient():
    rng = np.random.default_rng(0)
    network = ByteGru(
        *(param.astype(float) for param in ByteGru.untrained(3, 2, rng).parameters())
    )
    windows = rng.integers(97, 100, (6, 4))
    labels = np.array([0, 1, 1, 0])
    windows[4:, 1] = PADDING

    def compute_loss() -> float:
        return -np.log(
            network.label(windows)[:, labels, range(4)][windows != PADDING]
        ).mean()

    for parameter, gradient in zip(
        network.parameters(), network.gradients(windows, labels)
    ):
        delta = 1e-6 * rng.normal(size=parameter.shape)
        parameter += delta
        loss_plus = compute_loss()
        parameter -= 2 * delta
        assert (loss_plus - compute_loss()) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-5
        )
        parameter += delta


def test_detects_language_from_byte_sequences_in_full_text(spark, tmp_path):
    rows = [
        (seed, generate_language_text(lang, seed), lang)
        for seed, lang in enumerate(["up", "down"] * 40)
    ]
    rows += [
        rows[0],
        (None, "abc", "up"),
        (900, None, "up"),
        (901, "1", "none"),
        (902, "ba", None),
    ]
    train_df = create_local_df(spark, rows, LANGUAGE_SCHEMA).coalesce(2)
    fit_language_model(train_df, FAST_TRAINING).save(spark, f"{tmp_path}/model")
    model = LanguageModel.load(spark, f"{tmp_path}/model")
    assert np.array_equal(
        model.inputs, fit_language_model(train_df.repartition(3), FAST_TRAINING).inputs
    )

    mixed_text = f"{generate_language_text('up', 1, 10_000)} {generate_language_text('down', 2, 30_000)}"
    texts = EDGE_CASE_TEXTS | {
        1: generate_language_text("up", 500).upper(),
        2: generate_language_text("down", 501),
        3: mixed_text,
    }
    docs_df = make_dirty_corpus(spark, texts)
    scored_rows = model.predict(docs_df, output="score").collect()
    predictions = {row.text: row.score for row in scored_rows}
    assert len(scored_rows) == docs_df.count()
    assert {predictions[text] for text in (None, "", " \t\n\r\n", "?!")} == {
        ("und", 0.0)
    }
    assert [predictions[texts[doc_id]].lang for doc_id in (1, 2, 3)] == [
        "up",
        "down",
        "down",
    ]
    assert predictions[mixed_text].score == pytest.approx(0.75, abs=0.05)

    up_text = generate_language_text("up", 7, 60)
    down_text = generate_language_text("down", 8, 60)
    labels = model.languages[model.by_position(up_text + down_text).argmax(axis=1)]
    assert (
        np.mean(
            labels
            == ["up"] * len(up_text.encode()) + ["down"] * len(down_text.encode())
        )
        > 0.95
    )


@pytest.mark.parametrize(
    ("rows", "answer"), [([], ("und", 0.0)), ([(1, "a", "xx")], ("xx", 1.0))]
)
def test_language_model_handles_zero_or_one_language(spark, rows, answer):
    model = fit_language_model(
        create_local_df(spark, rows, LANGUAGE_SCHEMA), FAST_TRAINING
    )
    assert model.predict(make_corpus(spark, {1: "text"})).first().language == answer
    assert model.predict(make_corpus(spark, {})).collect() == []


def test_identity_swapper_cycles_through_other_terms_in_group():
    swapper = IdentitySwapper([("Elf", "dwarf", "hill giant"), ("loner",)])
    swapped = [swapper.swapped("The ELF, a loner, by itself", i) for i in range(3)]
    assert swapped == [
        f"the {term}, a loner, by itself" for term in ("dwarf", "hill giant", "dwarf")
    ]


def test_counterfactual_penalty_reduces_identity_bias_and_still_flags_insults(spark):
    # Synthetic comments where "elf" appears mostly in toxic examples, some with no insult.
    examples = (
        [("elf dimwit", 1)] * 3 + [("elf", 1)] * 2 + [("elf", 0), ("dwarf dimwits", 1)]
    )
    examples += [("dwarf", 0), ("gnome", 0), ("", 0)] * 6
    texts = {
        seed: f"{generate_text(seed, 6)} {words}"
        for seed, (words, _) in enumerate(examples * 20)
    }
    label_rows = enumerate(label for _, label in examples * 20)
    docs_df = make_corpus(spark, texts)
    labels_df = create_local_df(spark, label_rows, "doc_id long, label int")
    test_df = make_corpus(
        spark, {1: "I am an elf", 2: "I am a gnome", 3: "you dimwitted gnome"}
    )
    fair_config = ToxicityTrainingConfig(identity_terms=[("elf", "dwarf", "gnome")])
    baseline_scores, fair_scores = (
        [
            row.score
            for row in fit_toxicity_model(docs_df, labels_df, config)
            .score(test_df)
            .collect()
        ]
        for config in (replace(fair_config, fairness=0), fair_config)
    )
    assert baseline_scores[0] > 0.5 > 0.05 > baseline_scores[1]
    assert fair_scores[0] < 0.2 and fair_scores[0] == pytest.approx(
        fair_scores[1], abs=0.03
    )
    assert fair_scores[2] > 0.7


def test_toxicity_model_scores_full_text_and_dirty_rows(spark, tmp_path):
    # Synthetic comments.
    texts = {
        seed: generate_text(seed, 20) + " DIMWIT!" * (seed % 4 == 0)
        for seed in range(80)
    }
    label_rows = [(seed, int(seed % 4 == 0)) for seed in texts] + [
        (doc_id, 0) for doc_id in EDGE_CASE_TEXTS
    ]
    label_rows += [(0, 0), (1, None), (2, 7), (None, 1), (555, 1)]
    labels_df = create_local_df(spark, label_rows, "doc_id long, label int")
    fit_toxicity_model(
        make_dirty_corpus(spark, EDGE_CASE_TEXTS | texts), labels_df
    ).save(spark, f"{tmp_path}/model")

    long_text = generate_text(999, 40_000)
    docs_df = make_dirty_corpus(
        spark, EDGE_CASE_TEXTS | {1: long_text, 2: f"{long_text} dimwit"}
    )
    scored_rows = (
        ToxicityModel.load(spark, f"{tmp_path}/model").score(docs_df).collect()
    )
    assert len(scored_rows) == docs_df.count()
    assert [row.doc_id for row in scored_rows if not 0 < row.score < 0.3] == [2]


def test_empty_training_set_yields_zero_toxicity_and_null_quality(spark):
    docs_df = make_corpus(spark, {1: "text"})
    empty_df = make_corpus(spark, {})
    labels_df = empty_df.selectExpr("doc_id", "1 AS label", "1 AS grade")
    toxicity_model = fit_toxicity_model(empty_df, labels_df)
    quality_model = fit_quality_model(empty_df, labels_df)
    assert toxicity_model.score(docs_df).first().score == 0
    assert quality_model.score(docs_df, min_grade=1).first().quality == (
        None,
        None,
        None,
    )
    assert (
        quality_model.score(toxicity_model.score(empty_df), min_grade=1).collect() == []
    )


def test_single_class_models_always_predict_that_class(spark):
    docs_df = make_corpus(spark, {1: "some text", 2: None})
    labels_df = docs_df.selectExpr("doc_id", "0 AS label", "4 AS grade")
    scored_df = fit_quality_model(docs_df, labels_df).score(
        fit_toxicity_model(docs_df, labels_df).score(docs_df), min_grade=4
    )
    assert all(
        row.score < 0.01 and row.quality == (4, 4, 1) for row in scored_df.collect()
    )


def test_ordinal_regression_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(20_000, 3))
    weights = [1.5, -0.5, 0.0]
    thresholds = [-2.0, 0.3, 0.8]
    levels = np.searchsorted(thresholds, x @ weights + rng.logistic(size=len(x)))
    fitted_params = fit_ordinal(
        SparseRows(len(x), *np.nonzero(x), x.ravel()), levels, 3, shrinkage=0
    )
    assert np.concatenate(fitted_params) == pytest.approx(
        [*thresholds, *weights], abs=0.06
    )


def test_quality_model_predicts_grades_for_held_out_texts(spark, tmp_path):
    # Synthetic texts for four grades: a repeated phrase, symbol noise, all caps and prose.
    text_generators = {
        1: lambda seed: f"{generate_text(seed, 4)} " * 12,
        2: lambda seed: generate_text(seed, 48).replace(" ", "### "),
        3: lambda seed: generate_text(seed, 48).upper(),
        5: lambda seed: generate_text(seed, 48),
    }
    grades = dict(enumerate([*text_generators] * 50))
    texts = {seed: text_generators[grade](seed) for seed, grade in grades.items()}
    docs_df = make_dirty_corpus(
        spark, EDGE_CASE_TEXTS | texts | {999: generate_text(999, 40_000)}
    )
    ratings = [
        *list(grades.items())[:120],
        (0, None),
        (1, math.nan),
        (None, 9),
        (3, 1),
        (-7, 1),
    ]
    ratings_df = create_local_df(spark, ratings, "doc_id long, grade double")
    fit_quality_model(docs_df, ratings_df).save(spark, f"{tmp_path}/model")
    model = QualityModel.load(spark, f"{tmp_path}/model")

    scored_rows = model.score(docs_df, min_grade=3).collect()
    predictions = {row.text: row.quality for row in scored_rows}
    assert len(scored_rows) == docs_df.count() and predictions[None] == predictions[""]
    assert all(1 <= quality.expected_grade <= 5 for quality in predictions.values())
    for seed in range(120, 200):
        expected_grade, grade, tail_probability = predictions[texts[seed]]
        assert round(expected_grade) == grade == grades[seed]
        assert (tail_probability > 0.5) == (grade >= 3)
    probabilities = model.probabilities(pa.array(list(texts.values())))
    assert (probabilities >= 0).all() and probabilities.sum(axis=1) == pytest.approx(1)
    assert np.array_equal(probabilities[5:6], model.probabilities(pa.array([texts[5]])))
