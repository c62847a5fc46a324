"""Tests for trees and forests: fit quality vs. exhaustive search, rules, determinism and scoring."""

import math
from collections import defaultdict

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import functions as F

from rowcast.functions.draws import sample_poisson
from rowcast.models import trees
from rowcast.models.tree_training import TreeTrainer
from rowcast.models.tree_tuning import TreeSpec
from rowcast.models.trees import Node, Tree, TreeModels
from rowcast.operators.encoding import Codebook, Features, assemble_feature_vectors
from rowcast.plans.trials import conversion, examples, saved_models
from rowcast.plans.trials import sql as trial_sql
from rowcast.reports import create_local_df
from rowcast.sources.tables import read_table
from tests import brute_force as brute
from tests.compare import assert_matches_sql, assert_same_rows, physical_plan


def matches_rule(pdf: pd.DataFrame, rule: str) -> np.ndarray:
    features = pdf[["country_group", *brute.TRIAL_NUMERIC_FEATURES]]
    return np.array(duckdb.from_df(features).project(rule).fetchall())[:, 0]


def relative_r2(pdf: pd.DataFrame, probabilities) -> float:
    exhaustive_r2 = brute.rmse_and_r2(pdf.label, brute.exhaustive_tree(pdf, depth=3))[1]
    return brute.rmse_and_r2(pdf.label, probabilities)[1] / exhaustive_r2


def forest_probabilities(pdf: pd.DataFrame, leaves) -> np.ndarray:
    """Score rows from leaf rules, checking leaf counts and that each row matches one leaf per tree."""
    leaf_masks = np.array([matches_rule(pdf, leaf.rule_text) for leaf in leaves])
    assert leaf_masks.sum(axis=1).tolist() == [leaf.n_rows for leaf in leaves]
    for tree_no in range(20):
        assert (
            leaf_masks[[leaf.tree_no == tree_no for leaf in leaves]].sum(axis=0) == 1
        ).all()
    return np.array([leaf.probability for leaf in leaves]) @ leaf_masks / 20


def test_tree_rules_partition_rows_nearly_as_well_as_exhaustive_search(spark, data_dir):
    pdf = brute.read_trial_rows(data_dir)
    leaves = sorted(conversion.trial_tree_rules(spark, data_dir).collect())
    assert [leaf.leaf_id for leaf in leaves] == list(range(len(leaves)))
    leaf_masks = np.array([matches_rule(pdf, leaf.rule_text) for leaf in leaves])
    assert (leaf_masks.sum(axis=0) == 1).all()
    for leaf, mask in zip(leaves, leaf_masks, strict=True):
        labels = pdf.label[mask]
        assert leaf.rule_text.count(" AND ") <= 2
        assert leaf[2:] == (len(labels), labels.sum(), int(labels.mean() > 0.5))
    leaf_means = np.array([leaf.n_converted / leaf.n_rows for leaf in leaves])
    assert relative_r2(pdf, leaf_means @ leaf_masks) > 0.9


def test_forest_rules_describe_twenty_different_trees(spark, data_dir):
    pdf = brute.read_trial_rows(data_dir)
    leaves = conversion.trial_forest_rules(spark, data_dir).collect()
    assert len({leaf.rule_text for leaf in leaves}) > 40
    assert relative_r2(pdf, forest_probabilities(pdf, leaves)) > 0.8


@pytest.mark.parametrize("n_rows", [500, 50_000, 5_000_000])
def test_variation_across_trees_matches_bootstrap_standard_error(spark, n_rows):
    df = spark.range(n_rows).selectExpr(
        "1 AS x", "int(id % 5 = 0) AS label", "0 AS part"
    )
    forest = TreeTrainer(df, Features(("x",)), [0]).fit_forest(
        [0], max_depth=1, n_trees=30
    )
    z_scores = [(tree.share(trees.ROOT) - 0.2) * n_rows**0.5 / 0.4 for tree in forest]
    assert abs(np.mean(z_scores)) < 0.6
    assert 0.65 < np.std(z_scores) < 1.35


@pytest.mark.parametrize("mean", [1, 9, 10, 60])
def test_bootstrap_weights_follow_poisson_distribution(spark, mean):
    samples_df = spark.range(2000).selectExpr(
        f"explode({sample_poisson(f'{mean}L', ['id'], 50)}) AS k"
    )
    counts = dict(samples_df.groupBy("k").count().collect())
    empirical_cdf = np.cumsum([counts.get(k, 0) / 100_000 for k in range(120)])
    expected_cdf = np.cumsum(
        [math.exp(-mean) * (mean**k / math.factorial(k)) for k in range(120)]
    )
    assert np.abs(empirical_cdf - expected_cdf).max() < 0.006


@pytest.mark.parametrize(
    "shares", [(0.4, 0.8, 0.6, 0.2), (0.1, 0.7, 0.3, 0.9, 0.2, 0.6, 0.7)]
)
def test_inlined_and_traversed_forests_give_identical_scores(
    spark, monkeypatch, shares
):
    models = TreeModels.of(
        Features(("id",)), {"forest": [Tree({1: Node(p)}) for p in shares]}
    )
    inlined, small_input = (
        models.score(spark.range(1), few_rows).first() for few_rows in (False, True)
    )
    monkeypatch.setattr(trees, "MAX_INLINE_NODES", 1)
    assert inlined == small_input == models.score(spark.range(1)).first()
    assert inlined.probability == 0.5


def test_conversion_job_fits_on_train_split_and_scores_all_trials(spark, data_dir):
    trials_df = read_table(spark, data_dir, "free_trials")
    job = conversion.fit_conversion(
        trials_df, read_table(spark, data_dir, "country_groups")
    )
    scores_pdf = pd.DataFrame(job.table.collect(), columns=job.table.columns)
    pdf = brute.read_trial_rows(data_dir).merge(
        scores_pdf.drop_duplicates(), validate="m:1"
    )
    assert (
        len(pdf)
        == len(scores_pdf)
        == trials_df.count() - job.reports["left_out"].rows[0][1]
    )

    train, holdout = (pdf[pdf.split_name == split] for split in ("train", "holdout"))
    leaf_means = train.groupby("tree_probability").label.mean()
    assert leaf_means.to_numpy() == pytest.approx(leaf_means.index.to_numpy())
    for name, n_rows, accuracy in job.reports["holdout_accuracy"].rows:
        assert relative_r2(train, train[f"{name}_probability"]) > 0.8
        assert n_rows == len(holdout)
        assert accuracy == pytest.approx(
            (holdout[f"{name}_prediction"] == holdout.label).mean()
        )
    standalone_accuracy = conversion.trial_holdout_accuracy(spark, data_dir).collect()
    assert_same_rows(standalone_accuracy, job.reports["holdout_accuracy"].rows)
    groups_by_frequency = train.country_group.value_counts().index
    assert job.reports["country_codes"].rows == list(enumerate(groups_by_frequency))


def test_reloaded_models_trained_before_cutoff_score_all_trials(
    spark, odd_dir, tmp_path
):
    scores_pdf = conversion.trial_model_save_and_reload(
        spark, odd_dir, f"{tmp_path}/nodes"
    ).toPandas()
    dated_pdf = brute.read_trial_rows(odd_dir).dropna(subset="started_at")
    pdf = dated_pdf.merge(scores_pdf.drop_duplicates(), validate="m:1")
    assert len(pdf) == len(scores_pdf) == len(dated_pdf)
    before_cutoff = pd.to_datetime(pdf.started_at, utc=True) < "2024-07-01"
    assert (pdf.split_name == np.where(before_cutoff, "train", "later")).all()

    leaf_means = pdf[before_cutoff].groupby("tree_probability").label.mean()
    assert leaf_means.to_numpy() == pytest.approx(leaf_means.index.to_numpy())
    assert relative_r2(pdf[before_cutoff], pdf[before_cutoff].forest_probability) > 0.8
    saved_rules = (
        trees.load_trees(spark, f"{tmp_path}/nodes", examples.FEATURES).rules().rows
    )
    total = sum(
        matches_rule(pdf, rule) * prob
        for name, *_, rule, prob in saved_rules
        if name == "forest"
    )
    assert pdf.forest_probability.to_numpy() == pytest.approx(total / 20)


def test_feature_importances_sum_gini_gains_of_saved_splits(spark, odd_dir):
    pdf = brute.read_trial_rows(odd_dir)
    split_gains = defaultdict(list)

    def weighted_gini(node_pdf: pd.DataFrame) -> float:
        return 2 * len(node_pdf) * node_pdf.label.var(ddof=0) if len(node_pdf) else 0.0

    def record_gains(
        name: str, tree: Tree, node_id: int, node_pdf: pd.DataFrame
    ) -> None:
        if (node := tree.nodes[node_id]).feature != trees.LEAF:
            values = node_pdf[node.feature]
            left = (
                values.isin(node.left_groups)
                if node.left_groups
                else values <= node.threshold
            )
            gain = (
                weighted_gini(node_pdf)
                - weighted_gini(node_pdf[left])
                - weighted_gini(node_pdf[~left])
            )
            split_gains[name, node.feature].append(gain)
            record_gains(name, tree, 2 * node_id, node_pdf[left])
            record_gains(name, tree, 2 * node_id + 1, node_pdf[~left])

    models = saved_models.read_tree_models(spark, odd_dir)
    for (name, _), tree in models.trees.items():
        record_gains(name, tree, trees.ROOT, pdf)
    expected = []
    for name in models.probability_columns:
        gains_by_feature = {
            feature: split_gains[name, feature] for feature in examples.FEATURES.columns
        }
        total = float(sum(map(sum, gains_by_feature.values()))) or 1.0
        for feature, gains in gains_by_feature.items():
            expected.append((name, feature, len(gains), sum(gains) / total))
    assert_same_rows(
        saved_models.trial_feature_importance(spark, odd_dir).collect(), expected
    )


def test_size_search_flags_most_accurate_candidate(spark, data_dir):
    candidates = conversion.trial_tree_size_search(spark, data_dir).collect()
    (best,) = [candidate for candidate in candidates if candidate.is_best]
    assert len({candidate[:3] for candidate in candidates}) == 20
    assert best.validation_accuracy == max(
        row.validation_accuracy for row in candidates
    )
    assert [row for row in candidates if row.holdout_accuracy is not None] == [best]
    assert best.holdout_accuracy > 0.6


def test_size_search_scores_match_individually_fitted_models(spark, small_dir):
    df = examples.read_examples(spark, small_dir)
    df = df.withColumn("part", conversion.SEARCH_SPLIT.part())
    trainer = TreeTrainer(df, examples.FEATURES, ["fit", "validation"])
    validation = df.where("part = 'validation'").toPandas()
    candidates = conversion.trial_tree_size_search(spark, small_dir).collect()
    scores = {candidate[:3]: candidate.validation_accuracy for candidate in candidates}
    for spec in (
        TreeSpec("tree", 1, 1),
        TreeSpec("tree", 4, 1),
        TreeSpec("forest", 5, 5),
    ):
        model = TreeModels.of(examples.FEATURES, {"model": spec.fit(trainer, ["fit"])})
        total = sum(
            matches_rule(validation, rule) * prob
            for *_, rule, prob in model.rules().rows
        )
        accuracy = ((total / spec.n_trees > 0.5) == validation.label).mean()
        assert scores[spec] == pytest.approx(accuracy)


def test_forest_does_not_depend_on_partitioning_or_holdout_rows(spark, small_dir):
    df = examples.read_examples(spark, small_dir).withColumn(
        "part", conversion.SPLIT.side()
    )
    perturbed_df = df.repartition(7).withColumns(
        {
            "label": F.expr("if(part = 'holdout', 1 - label, label)"),
            "seconds_watched": F.expr("if(part = 'holdout', 5, seconds_watched)"),
        }
    )

    def fit_forest_rules(input_df):
        forest = TreeTrainer(input_df, examples.FEATURES, ["train"]).fit_forest(
            ["train"], 3, 5
        )
        return TreeModels.of(examples.FEATURES, {"forest": forest}).rules().rows

    assert fit_forest_rules(df) == fit_forest_rules(perturbed_df)


def test_tree_on_aggregated_rows_matches_mllib_gini_classifier(spark, small_dir):
    features = Features(("country_group", "rebill_period", "hours"), ("country_group",))
    df = examples.read_examples(spark, small_dir).selectExpr(
        "*", "least(seconds_watched div 3600, 9) AS hours", "'train' AS part"
    )
    tree = TreeTrainer(df, features, ["train"]).fit_tree(["train"], max_depth=3)
    actual_df = TreeModels.of(features, {"tree": tree}).score(df)

    codebook = Codebook.learn(df, features.categorical)
    vectors_df = assemble_feature_vectors(
        codebook.encode(df), features, codebook.sizes, one_hot=False
    )
    expected_df = (
        DecisionTreeClassifier(maxDepth=3, impurity="gini")
        .fit(vectors_df)
        .transform(vectors_df)
    )
    assert_same_rows(
        actual_df.selectExpr("trial_id", "double(probability > 0.5)").collect(),
        expected_df.select("trial_id", "prediction").collect(),
    )


def test_truncated_deep_tree_equals_shallow_tree(spark, small_dir):
    df = examples.read_examples(spark, small_dir).withColumn("part", F.lit("train"))
    trainer = TreeTrainer(df, examples.FEATURES, ["train"])
    (deep_tree,) = trainer.with_inner_shares(trainer.fit_tree(["train"], 4), ["train"])
    truncated_rules, shallow_rules = (
        TreeModels.of(examples.FEATURES, {"tree": model}).rules().rows
        for model in ([deep_tree.cut(2)], trainer.fit_tree(["train"], 2))
    )
    assert_same_rows(truncated_rules, shallow_rules)


def test_tree_splits_despite_class_imbalance(spark):
    df = spark.range(1000).selectExpr(
        "id % 2 AS x", "int(id % 10 = 1) AS label", "'train' AS part"
    )
    (tree,) = TreeTrainer(df, Features(("x",)), ["train"]).fit_tree(["train"], 3)
    assert [tree.share(leaf) for leaf in tree.leaves()] == [0.0, 0.2]


def test_feature_names_do_not_collide_with_internal_columns(spark):
    names = ("weight", "n", "value", "count")
    other_cols = [f"id % 3 AS {name}" for name in names[1:]]
    df = spark.range(20).selectExpr(
        "id AS weight", *other_cols, "int(id > 6) AS label", "0 AS part"
    )
    (tree,) = TreeTrainer(df, Features(names), [0]).fit_tree([0], 2)
    assert [tree.rule(leaf, {}) for leaf in tree.leaves()] == [
        "weight <= 6",
        "weight > 6",
    ]


def test_rules_are_readable_sql():
    tree = Tree(
        {
            1: Node(0.5, "n", threshold=1e10),
            2: Node(0.1),
            3: Node(0.7, "name", left_groups=("O'Neil",)),
            6: Node(0.6),
            7: Node(0.8),
        }
    )
    assert tree.rule(2, {}) == "n <= 10000000000"
    assert tree.rule(7, {}) == "n > 10000000000 AND name NOT IN ('O''Neil')"
    assert tree.rule(7, {"name": ["b", "O'Neil", "a"]}).endswith(
        " AND name IN ('a', 'b')"
    )
    assert tree.cut(0).rule(1, {}) == "TRUE"


def test_models_round_trip_through_node_table(spark, small_dir):
    models = saved_models.read_tree_models(spark, small_dir)
    assert TreeModels.from_table(models.node_table(spark), examples.FEATURES) == models


def test_array_traversal_of_large_forests_matches_sql(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(trees, "MAX_INLINE_NODES", 10)
    scores_df = saved_models.trial_conversion_scores(spark, odd_dir)
    assert_matches_sql(scores_df, odd_dir, trial_sql.CONVERSION_SCORES_SQL)
    assert "Exchange" not in physical_plan(scores_df)
    segments_df = saved_models.saved_tree_segments(spark, odd_dir).drop("rule_text")
    assert_matches_sql(segments_df, odd_dir, trial_sql.SEGMENT_COUNTS_SQL)


def test_saved_rules_match_leaf_row_counts(spark, odd_dir):
    pdf = brute.read_trial_rows(odd_dir)
    for leaf in saved_models.saved_tree_segments(spark, odd_dir).collect():
        assert matches_rule(pdf, leaf.rule_text).sum() == leaf.n_rows


def test_50k_node_forest_scores_match_reference_traversal(spark):
    rng = np.random.default_rng(3)
    categories = ["O'Neil", "😀", "", "${x}"]

    def make_random_node(node_id: int) -> Node:
        if node_id >= 512:
            return Node(rng.random())
        if rng.random() < 0.2:
            return Node(
                0.5, "kind", left_groups=tuple(rng.choice(categories, 2).tolist())
            )
        return Node(0.5, "xy"[rng.integers(2)], float(rng.integers(10)))

    def predict_probability(tree: Tree, row: dict) -> float:
        node_id = trees.ROOT
        while (node := tree.nodes[node_id]).feature != trees.LEAF:
            value = row[node.feature]
            left = (
                value in node.left_groups
                if node.left_groups
                else value <= node.threshold
            )
            node_id = 2 * node_id + (not left)
        return node.share

    forest = [
        Tree({node_id: make_random_node(node_id) for node_id in range(1, 1024)})
        for _ in range(50)
    ]
    rows = [
        (category, x, 9 - x)
        for category in [*categories, "unseen", None]
        for x in range(10)
    ]
    models = TreeModels.of(Features(("x", "kind", "y"), ("kind",)), {"forest": forest})
    scored = models.score(
        create_local_df(spark, rows, "kind string, x int, y int")
    ).collect()
    expected = [
        np.mean([predict_probability(tree, row.asDict()) for tree in forest])
        for row in scored
    ]
    assert len(scored) == len(rows)
    assert [row.probability for row in scored] == pytest.approx(expected)


@pytest.mark.parametrize("few_rows", [False, True])
def test_null_numeric_feature_gives_null_probability(spark, few_rows):
    stump = Tree({1: Node(0.5, "x", threshold=1.0), 2: Node(0.25), 3: Node(0.75)})
    models = TreeModels.of(Features(("x",)), {"stump": [stump]})
    scored_df = models.score(
        create_local_df(spark, [(1,), (2,), (None,)], "x int"), few_rows
    )
    assert [row.probability for row in scored_df.collect()] == [0.25, 0.75, None]


def test_tree_trainer_raises_on_null_category(spark):
    df = spark.range(9).selectExpr(
        "id", "nullif(id % 3, 0) AS kind", "1 AS label", "'a' AS part"
    )
    with pytest.raises(ValueError, match="kind is null"):
        TreeTrainer(df, Features(("id", "kind"), ("kind",)), ["a"])
