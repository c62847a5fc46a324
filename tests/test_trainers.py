"""Tests for the least-squares and logistic trainers: MLlib parity and degenerate inputs."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from rowcast.models import logistic, summary, terms
from rowcast.models.fitted import Penalty, load_model
from rowcast.models.grouped import fit_per_group
from rowcast.models.least_squares import LeastSquaresTrainer, linear_trainer
from rowcast.models.logistic import logistic_trainer
from rowcast.models.solver import newton_step
from rowcast.models.tuning import (
    cross_validate,
    fit_single_model,
    grid_search,
    index_of_best,
    penalty_grid,
)
from rowcast.models.wide import WideLinearTrainer, WideLogisticTrainer
from rowcast.operators.encoding import Codebook, Features, assemble_feature_vectors
from rowcast.plans.subscribers import examples
from rowcast.session import get_shared_folder
from tests.compare import assert_same_rows

GRID = penalty_grid([0.05])


@pytest.fixture
def snapshots(spark, small_dir):
    df = examples.read_valid_snapshots(spark, small_dir)
    return df.withColumn("part", examples.TUNING_SPLIT.part())


def made_up(spark, *columns: str, n_rows: int = 300):
    return spark.range(0, n_rows, numPartitions=3).selectExpr(*columns, "'all' AS part")


def assert_same_search(actual, expected):
    assert actual.scores == pytest.approx(expected.scores, abs=1e-5)
    assert actual.model.objective == pytest.approx(expected.model.objective, rel=1e-7)
    assert_same_rows(
        actual.model.coefficients().rows, expected.model.coefficients().rows, 1e-3
    )


def test_least_squares_matches_mllib_fallback_for_wide_designs(snapshots, monkeypatch):
    df = examples.with_usage_label(snapshots)
    native_search = grid_search(linear_trainer(df, examples.FEATURES), GRID, "r2")
    monkeypatch.setattr(summary, "MAX_TERMS", 10)
    wide_trainer = linear_trainer(df, examples.FEATURES)
    assert isinstance(wide_trainer, WideLinearTrainer)
    assert_same_search(native_search, grid_search(wide_trainer, GRID, "r2"))


def test_logistic_matches_mllib_fallback_for_wide_designs(snapshots, monkeypatch):
    df = examples.with_inactivity_label(snapshots)
    with logistic_trainer(df, examples.FEATURES) as trainer:
        native_search = grid_search(trainer, GRID, "accuracy")
        assert (
            grid_search(trainer, GRID, "r2").model.penalty
            == native_search.model.penalty
        )
    monkeypatch.setattr(summary, "MAX_CELLS", 10)
    with logistic_trainer(df, examples.FEATURES) as wide_trainer:
        assert isinstance(wide_trainer, WideLogisticTrainer)
        assert_same_search(native_search, grid_search(wide_trainer, GRID, "accuracy"))


@pytest.fixture
def half_copies(spark):
    """Return a DataFrame in which every second row is a duplicate of the same record."""
    keys_df = spark.range(600).selectExpr("if(id % 2 = 0, 5, id) AS k", "'all' AS part")
    return keys_df.selectExpr(
        "*", "k % 11 AS x", "k % 5 AS kind", "int(x + k % 7 > 8) AS label"
    )


@pytest.mark.parametrize("max_normal_terms", [0, 100], ids=["iterative", "one_pass"])
def test_weighting_by_duplicate_count_preserves_linear_fit(
    half_copies, monkeypatch, max_normal_terms
):
    monkeypatch.setattr("rowcast.models.wide.MAX_NORMAL_TERMS", max_normal_terms)
    features = Features(("x", "kind"), ("kind",))
    native_model, mllib_model = (
        fit_single_model(
            make_trainer(half_copies, features), ["all"], Penalty(0.05, 0.5)
        )
        for make_trainer in (linear_trainer, WideLinearTrainer)
    )
    assert native_model.objective == pytest.approx(mllib_model.objective, rel=1e-9)
    assert_same_rows(
        native_model.coefficients().rows, mllib_model.coefficients().rows, 1e-5
    )


def test_weighting_by_duplicate_count_preserves_logistic_fit(half_copies):
    features = Features(("x", "kind"), ("kind",))
    penalty = Penalty(0.05, 0.5)
    codebook = Codebook.learn(half_copies, ["kind"])
    vectors_df = assemble_feature_vectors(
        codebook.encode(half_copies), features, codebook.sizes
    )
    unweighted_model = LogisticRegression(
        regParam=0.05, elasticNetParam=0.5, tol=1e-10
    ).fit(vectors_df)
    with logistic_trainer(half_copies, features) as native_trainer:
        for trainer in (native_trainer, WideLogisticTrainer(half_copies, features)):
            weights = fit_single_model(trainer, ["all"], penalty).weights
            assert weights == pytest.approx(
                unweighted_model.coefficients.toArray(), abs=1e-5
            )


@pytest.mark.parametrize("trainer", [WideLinearTrainer, WideLogisticTrainer])
def test_wide_trainers_handle_empty_and_all_duplicate_input(spark, trainer):
    wide_trainer = trainer(made_up(spark, "3 AS x", "1 AS label"), Features(("x",)))
    assert fit_single_model(wide_trainer, ["none"]).intercept is None
    assert fit_single_model(wide_trainer, ["all"]).intercept > 0


def test_too_many_numeric_features_fall_back_to_mllib(spark):
    names = tuple(f"x{index}" for index in range(summary.MAX_NUMERIC_FEATURES + 1))
    columns = [f"pmod(hash(id, '{name}'), 10) AS {name}" for name in names]
    trainer = linear_trainer(
        made_up(spark, *columns, "2 * x0 - x7 AS label"), Features(names)
    )
    assert isinstance(trainer, WideLinearTrainer)
    expected = [{"x0": 2, "x7": -1}.get(name, 0) for name in names]
    assert fit_single_model(trainer, ["all"]).weights == pytest.approx(
        expected, abs=1e-9
    )


def test_weak_lasso_on_high_cardinality_feature_converges_in_few_solves(
    spark, monkeypatch
):
    noisy_label = "1e5D * pmod(hash(id), 7) + 300 * (id % 50) AS label"
    df = made_up(
        spark,
        "id % 50 AS x",
        "pmod(hash(id, 1), 1000) AS place",
        noisy_label,
        n_rows=4000,
    )
    trainer = linear_trainer(df, Features(("x", "place"), ("place",)))
    monkeypatch.setattr(np.linalg, "solve", Mock(wraps=np.linalg.solve))
    lasso, ols = (
        fit_single_model(trainer, ["all"], Penalty(strength, 1.0))
        for strength in (0.01, 0.0)
    )
    assert np.linalg.solve.call_count < 60
    assert ols.objective < lasso.objective < ols.objective * (1 + 1e-5)


def test_holdout_rows_do_not_leak_into_training(snapshots):
    df = examples.with_usage_label(snapshots)
    perturbed_df = df.repartition(5).withColumns(
        {
            "label": F.expr("if(part = 'holdout', 1000000000, label)"),
            "country": F.expr("if(part = 'holdout', 'elsewhere', country)"),
        }
    )
    baseline_coefs, perturbed_coefs = (
        grid_search(linear_trainer(input_df, examples.FEATURES), GRID, "r2")
        .model.coefficients()
        .rows
        for input_df in (df, perturbed_df)
    )
    assert_same_rows(baseline_coefs, perturbed_coefs)


def test_reloaded_model_gives_identical_predictions(spark, snapshots, tmp_path):
    df = examples.with_usage_label(snapshots)
    model = fit_single_model(
        linear_trainer(df, examples.FEATURES), ["fit"], Penalty(0.1)
    )
    model.save(spark, f"{tmp_path}/model")
    rescored_df = load_model(spark, f"{tmp_path}/model").score(df, "prediction")
    assert rescored_df.drop("model_name").collect() == model.score(df).collect()


def test_fit_is_optimal_with_constant_and_collinear_features(spark):
    df = made_up(
        spark, "id AS a", "2 * id + 1 AS b", "0.1D AS flat", "5 * id + 3 AS label"
    )
    trainer = linear_trainer(df, Features(("a", "b", "flat")))
    model = fit_single_model(trainer, ["all"])
    assert model.weights[2] == 0
    assert not model.is_unique
    assert trainer.evaluate([model], ["all"]) == [(300, 0.0, 1.0)]


def test_large_offsets_do_not_reduce_precision(spark):
    df = made_up(
        spark, "1e12D + id % 10 AS x", "1e13D + 3 * (id % 10) + id % 3 AS label"
    )
    model = fit_single_model(linear_trainer(df, Features(("x",))), ["all"])
    assert model.weights == pytest.approx([3.0], rel=1e-12)


def test_duplicate_outliers_in_another_split_do_not_reduce_precision(spark):
    df = spark.range(900).selectExpr(
        "id % 3 = 0 AS part",
        "if(part, id % 7, 2147483647) AS x",
        "if(part, 3 * x, 0) AS label",
    )
    model = fit_single_model(linear_trainer(df, Features(("x",))), [True])
    assert model.weights == pytest.approx([3.0], rel=1e-12)


@pytest.mark.parametrize("gap", ["NULL", "double('nan')", "double('-inf')"])
def test_null_or_non_finite_feature_raises_only_in_training_splits(spark, gap):
    df = spark.range(50).selectExpr(
        f"if(id = 7, {gap}, id) x", "id label", "id % 2 part"
    )
    trainer = linear_trainer(df, Features(("x",)))
    assert fit_single_model(trainer, [0]).weights == pytest.approx([1.0])
    with pytest.raises(ValueError, match="x is null or not finite"):
        fit_single_model(trainer, [0, 1])


def test_logistic_trainer_cleans_up_shared_folder(spark):
    shared_dir = Path(urlparse(get_shared_folder(spark)).path)
    before = set(shared_dir.iterdir())
    with logistic_trainer(
        made_up(spark, "id AS x", "id % 2 AS label"), Features(("x",))
    ):
        assert len(set(shared_dir.iterdir()) - before) == 1
    assert set(shared_dir.iterdir()) == before


def test_constant_label_gives_intercept_only_model(spark):
    trainer = linear_trainer(
        made_up(spark, "id AS x", "0.7D AS label"), Features(("x",))
    )
    model = fit_single_model(trainer, ["all"], Penalty(0.1, 0.5))
    assert model.coefficients().rows == [("intercept", 0.7), ("x", 0.0)]
    assert trainer.evaluate([model], ["all"]) == [(300, 0.0, None)]


@pytest.mark.parametrize(
    "max_normal_terms", [None, 0, 100], ids=["sums", "iterative", "one_pass"]
)
@pytest.mark.parametrize(
    "outside_first_fold", ["7", "2 * y + 1"], ids=["constant", "collinear"]
)
def test_cross_validation_returns_no_score_for_rank_deficient_fit(
    spark, monkeypatch, outside_first_fold, max_normal_terms
):
    monkeypatch.setattr("rowcast.models.wide.MAX_NORMAL_TERMS", max_normal_terms)
    make_trainer = linear_trainer if max_normal_terms is None else WideLinearTrainer
    x_expr = f"if(part = 0, id, {outside_first_fold}) AS x"
    df = spark.range(90).selectExpr(
        "id % 3 AS part", "id % 7 AS y", x_expr, "id AS label"
    )
    scores_by_fold = cross_validate(make_trainer(df, Features(("x", "y"))))
    assert [scores.rmse is None for scores in scores_by_fold.values()] == [
        True,
        False,
        False,
    ]


def test_categories_in_rejected_rows_do_not_count_towards_size_limits(
    spark, monkeypatch
):
    monkeypatch.setattr(summary, "MAX_TERMS", 3)
    monkeypatch.setattr(summary, "MAX_CELLS", 3)
    df = spark.range(200).selectExpr(
        "if(id < 90, 'all', 'junk') AS part",
        "if(id < 90, id % 3, id) AS kind",
        "id AS label",
    )
    trainer = linear_trainer(df, Features(("kind",), ("kind",)), rejected=["junk"])
    assert isinstance(trainer, LeastSquaresTrainer)
    assert trainer.row_counts() == {"all": 90, "junk": 110}


def test_large_per_split_offsets_do_not_reduce_precision(spark):
    df = spark.range(600).selectExpr(
        "id % 2 AS part",
        "if(part = 0, 1e12D, -1e9D) + id % 7 AS x",
        "3 * (id % 7) AS label",
    )
    trainer = linear_trainer(df, Features(("x",)))
    for split in (0, 1):
        assert fit_single_model(trainer, [split]).weights == pytest.approx(
            [3.0], rel=1e-12
        )


def test_batched_grid_fit_matches_unbatched_fit(half_copies, monkeypatch):
    with logistic_trainer(half_copies, Features(("x", "kind"), ("kind",))) as trainer:
        design = trainer.design(["all"])
        unbatched_models = trainer.fit(design, ["all"], GRID)
        monkeypatch.setattr(logistic, "MAX_SUMS", 60)
        products_spy = Mock(wraps=trainer._weighted_products)
        monkeypatch.setattr(trainer, "_weighted_products", products_spy)
        batched_models = trainer.fit(design, ["all"], GRID)
    assert max(len(call.args[1]) for call in products_spy.call_args_list) == 2
    for unbatched, batched in zip(unbatched_models, batched_models, strict=True):
        assert unbatched.weights == pytest.approx(batched.weights, rel=1e-12)


def test_inlined_and_joined_terms_give_identical_predictions(snapshots, monkeypatch):
    df = examples.with_usage_label(snapshots)
    model = fit_single_model(
        linear_trainer(df, examples.FEATURES), ["fit"], Penalty(0.1)
    )
    inlined = model.score(df).select("observation_id", "prediction").collect()
    monkeypatch.setattr(terms, "MAX_INLINE_TERMS", 2)
    joined = model.score(df).select("observation_id", "prediction").collect()
    assert sorted(inlined) == sorted(joined)


def test_logistic_fit_handles_separable_data_with_extreme_outlier(spark):
    df = made_up(
        spark, "if(id = 0, 2147483647, id) AS x", "id AS y", "int(id > 150) AS label"
    )
    features = Features(("x", "y"))
    penalty = Penalty(0.001, 0.5)
    with logistic_trainer(df, features) as trainer:
        model = fit_single_model(trainer, ["all"], penalty)
    mllib_model = fit_single_model(WideLogisticTrainer(df, features), ["all"], penalty)
    assert model.objective == pytest.approx(mllib_model.objective, rel=1e-7)


@pytest.mark.parametrize("label", [0, 1])
def test_logistic_fit_on_single_class_predicts_that_class(spark, label):
    df = made_up(spark, "id AS x", f"{label} AS label")
    with logistic_trainer(df, Features(("x",))) as trainer:
        model = fit_single_model(trainer, ["all"], Penalty(0.1))
        assert trainer.evaluate([model], ["all"])[0].accuracy == 1
    assert model.objective is None


def test_groups_without_unique_fit_return_nulls(spark):
    df = spark.range(20).selectExpr(
        "id AS a",
        """inline(array(
            struct('exact' AS g, id % 3 AS b, 1 + 2 * id - id % 3 AS y),
            struct('flat label' AS g, id % 3 AS b, 4L AS y),
            struct('collinear' AS g, 7 * id - 2 AS b, id AS y),
            struct('constant' AS g, 3L AS b, id AS y),
            struct('too few' AS g, if(id < 9, id % 3, NULL) AS b, id AS y)
        ))""",
    )
    unfitted = (None, [None, None], None, None)
    expected = [
        ("exact", 20, 1.0, [2.0, -1.0], 0.0, 1.0),
        ("flat label", 20, 4.0, [0.0, 0.0], 0.0, None),
        ("collinear", 20, *unfitted),
        ("constant", 20, *unfitted),
        ("too few", 9, *unfitted),
    ]
    assert_same_rows(
        fit_per_group(df, ["g"], ["a", "b"], "y", min_rows=10).collect(), expected
    )


def test_index_of_best_returns_first_index_on_ties():
    assert index_of_best([None, -2.0, -1.0, -1.0]) == 2
    assert index_of_best([None, None]) == 0


@settings(max_examples=300, deadline=None, database=None)
@given(
    seed=st.integers(0, 2**32 - 1),
    n_rows=st.integers(2, 40),
    l1=st.sampled_from([0.0, 1e-7, 0.01, 0.5]),
    l2=st.sampled_from([0.0, 1e-7, 0.1]),
)
def test_solver_weights_satisfy_kkt_conditions(seed, n_rows, l1, l2):
    rng = np.random.default_rng(seed)
    x = rng.integers(0, 2, size=(n_rows, 12)).astype(float)
    x = np.c_[x, x[:, 0], 1 - x[:, 1], x[:, 2] + x[:, 3]]
    y = rng.normal(size=n_rows) + x[:, 0]
    scale = x.std(axis=0)
    augmented = np.c_[np.ones(n_rows), y, x]

    intercept, weights = newton_step(
        augmented.T @ augmented / n_rows, scale * 0, scale, l1, l2
    )
    residuals = y - intercept - x @ weights
    non_constant = scale > 0
    beta = (weights * scale)[non_constant]
    neg_gradient = (
        residuals @ x[:, non_constant] / scale[non_constant] / n_rows - l2 * beta
    )
    assert residuals.sum() == pytest.approx(0, abs=1e-8)
    assert neg_gradient[beta != 0] == pytest.approx(
        l1 * np.sign(beta[beta != 0]), abs=1e-8
    )
    assert (np.abs(neg_gradient) <= l1 + 1e-8).all()
