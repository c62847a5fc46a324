"""Fit, explain and tune the decision tree and the random forest for trial conversion."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcast.models.tree_training import TreeTrainer
from rowcast.models.tree_tuning import FOREST, TREE, search_tree_sizes
from rowcast.models.trees import Tree, TreeModels, load_trees
from rowcast.operators.split import HOLDOUT, TRAIN, TRAINING_PARTS, Split
from rowcast.operators.validation import (
    first_failure_reason,
    build_rejection_report,
    filter_valid_rows,
)
from rowcast.plans.trials.examples import (
    CHECKS,
    FEATURES,
    TABLE,
    with_group_and_label,
    read_examples,
)
from rowcast.reports import JobResult, Report
from rowcast.session import new_run_folder, run_concurrently
from rowcast.sources.csv_files import Source, is_csv, read_input
from rowcast.sources.tables import read_table

MAX_DEPTH = 3
N_TREES = 20
SPLIT = Split("trial_id", holdout=0.1, portable=False)
SCORE_FROM = datetime(2024, 7, 1, tzinfo=UTC)

SEARCH_DEPTHS = (1, 2, 3, 4, 5)
SEARCH_FOREST_SIZES = (5, 10, 20)
SEARCH_SPLIT = Split("trial_id", holdout=0.1, validation=0.2, portable=False)


def fit_conversion(
    trials: DataFrame,
    country_groups: DataFrame | None = None,
    split: Split = SPLIT,
    max_depth: int = MAX_DEPTH,
    n_trees: int = N_TREES,
) -> JobResult:
    """Fit a tree and a forest on the training set, then score the training and holdout sets.

    Reports: ``left_out`` (rejected row counts by reason), ``country_codes``, the ``rules`` of
    every tree, and each model's ``holdout_accuracy``.
    """
    labelled = with_group_and_label(trials, country_groups)
    checks = (*CHECKS, split.has_key)
    trainer = TreeTrainer(
        labelled.withColumn("part", first_failure_reason(checks, split.side())),
        FEATURES,
        [TRAIN],
    )
    fitted = _fit_tree_and_forest(trainer, max_depth, n_trees)
    models = TreeModels.of(FEATURES, fitted)

    n_holdout = trainer.row_counts().get(HOLDOUT, 0)
    accuracies = trainer.accuracies(fitted, [HOLDOUT])
    codes = list(enumerate(trainer.categories["country_group"]))
    reports = {
        "left_out": build_rejection_report(checks, trainer.row_counts()),
        "country_codes": Report("code int, country_group string", codes),
        "rules": models.rules(trainer.categories),
        "holdout_accuracy": Report(
            "model_name string, n_rows bigint, accuracy double",
            [(name, n_holdout, accuracy) for name, accuracy in accuracies.items()],
        ),
    }
    return JobResult(
        _scores(filter_valid_rows(labelled, checks), split.side(), models),
        reports,
        models,
    )


def read_country_groups(spark: SparkSession, source: Source) -> DataFrame | None:
    """Read a data folder's country groups. Return None for CSV, which uses the built-in groups."""
    return None if is_csv(source) else read_table(spark, source, "country_groups")


def trial_conversion_models(spark: SparkSession, source: Source) -> DataFrame:
    """Predict conversion probabilities for trials in a data folder or CSV, and log the reports."""
    groups = read_country_groups(spark, source)
    return fit_conversion(read_input(spark, source, TABLE), groups).logged()


def trial_holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a tree and a forest, and return their accuracies on the same holdout set."""
    groups = read_table(spark, data_dir, "country_groups")
    return fit_conversion(read_table(spark, data_dir, TABLE), groups).report(
        "holdout_accuracy"
    )


def trial_model_save_and_reload(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = SCORE_FROM,
) -> DataFrame:
    """Fit both models on trials before ``cutoff``, save and reload them, and score all trials.

    Tree nodes are written to ``output_dir``, which defaults to a new subfolder of the shared
    folder. If no trials precede ``cutoff``, no models are fitted and the result is empty.
    """
    examples = read_examples(spark, data_dir).filter("started_at IS NOT NULL")
    is_train = F.col("started_at") < cutoff
    trainer = TreeTrainer(
        examples.filter(is_train).withColumn("part", F.lit(TRAIN)), FEATURES, [TRAIN]
    )
    model_dir = output_dir or new_run_folder(spark, "conversion-models")
    TreeModels.of(FEATURES, _fit_tree_and_forest(trainer, MAX_DEPTH, N_TREES)).save(
        spark, model_dir
    )
    reloaded = load_trees(spark, model_dir, FEATURES)
    scores = _scores(examples, F.when(is_train, TRAIN).otherwise("later"), reloaded)
    return scores.filter(F.lit(bool(reloaded.trees)))


def trial_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a shallow tree's leaves as customer segments, with trial and conversion counts."""
    trainer = _build_trainer(spark, data_dir, F.lit(TRAIN), [TRAIN])
    model = TreeModels.of(FEATURES, {"tree": trainer.fit_tree([TRAIN], MAX_DEPTH)})
    return model.segments(trainer.cells([TRAIN]), trainer.categories).selectExpr(
        "leaf_id",
        "rule_text",
        "n_rows",
        "n_hits AS n_converted",
        "int(2 * n_hits > n_rows) AS prediction",
    )


def trial_forest_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest and return each leaf's rule, trial count and conversion probability."""
    trainer = _build_trainer(spark, data_dir, F.lit(TRAIN), [TRAIN])
    model = TreeModels.of(
        FEATURES, {"forest": trainer.fit_forest([TRAIN], MAX_DEPTH, N_TREES)}
    )
    segments = model.segments(trainer.cells([TRAIN]), trainer.categories)
    return segments.select("tree_no", "leaf_id", "rule_text", "n_rows", "probability")


def trial_tree_size_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation accuracy by depth and forest size, and the best model's holdout accuracy.

    The best model is refitted on all training rows before holdout evaluation. Its rules are logged.
    """
    trainer = _build_trainer(spark, data_dir, SEARCH_SPLIT.part(), TRAINING_PARTS)
    search = search_tree_sizes(trainer, SEARCH_DEPTHS, SEARCH_FOREST_SIZES)
    rules = search.model.rules(trainer.categories)
    return JobResult(search.candidates.to_frame(spark), {"rules": rules}).logged()


def _fit_tree_and_forest(
    trainer: TreeTrainer, max_depth: int, n_trees: int
) -> dict[str, list[Tree]]:
    fit_actions = {
        TREE: lambda: trainer.fit_tree([TRAIN], max_depth),
        FOREST: lambda: trainer.fit_forest([TRAIN], max_depth, n_trees),
    }
    return dict(
        zip(
            fit_actions,
            run_concurrently(trainer.spark, fit_actions.values()),
            strict=True,
        )
    )


def _scores(examples: DataFrame, split_name: Column, models: TreeModels) -> DataFrame:
    output_columns = [
        "trial_id",
        split_name.alias("split_name"),
        "country_group",
        "label",
    ]
    for name in (TREE, FOREST):
        # An empty training set produces no model or probability column, so fall back to NULL.
        probability = F.expr(models.probability_columns.get(name, "double(NULL)"))
        output_columns.append(probability.alias(f"{name}_probability"))
        output_columns.append(
            (probability > 0.5).cast("int").alias(f"{name}_prediction")
        )
    return models.with_probabilities(examples).select(*output_columns)


def _build_trainer(
    spark: SparkSession, data_dir: str, part: Column, training_parts: list[str]
) -> TreeTrainer:
    return TreeTrainer(
        read_examples(spark, data_dir).withColumn("part", part),
        FEATURES,
        training_parts,
    )
