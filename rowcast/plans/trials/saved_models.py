"""Apply the saved trees and forests to current trials, and compare them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcast.functions.columns import binarize
from rowcast.models.trees import TreeModels, split_cells_by_label
from rowcast.operators.metrics import compare_classifiers
from rowcast.operators.validation import filter_valid_rows
from rowcast.plans.countries import with_country_group
from rowcast.plans.trials.examples import CHECKS, FEATURES, TABLE, read_examples
from rowcast.sources.tables import read_table


def read_tree_models(spark: SparkSession, data_dir: str) -> TreeModels:
    return TreeModels.from_table(read_table(spark, data_dir, "tree_nodes"), FEATURES)


def score_trials(
    trials: DataFrame, models: TreeModels, country_groups: DataFrame | None = None
) -> DataFrame:
    """Predict the conversion probability of every valid trial with each model."""
    scored = models.score(
        with_country_group(filter_valid_rows(trials, CHECKS), country_groups)
    )
    prediction = binarize("probability", 0.5).alias("prediction")
    return scored.select("trial_id", "model_name", "probability", prediction)


def trial_conversion_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the conversion probability of every valid trial with each saved tree and forest."""
    trials, groups = (
        read_table(spark, data_dir, table) for table in (TABLE, "country_groups")
    )
    return score_trials(trials, read_tree_models(spark, data_dir), groups)


def saved_tree_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved leaf's rule, with its trial and conversion counts on current data."""
    models = read_tree_models(spark, data_dir)
    return models.segments(models.cells(read_examples(spark, data_dir))).select(
        "model_name",
        "tree_no",
        "node_no",
        "rule_text",
        binarize("probability", 0.5).alias("prediction"),
        "n_rows",
        F.col("n_hits").alias("n_converted"),
    )


def trial_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's normalized Gini feature importances on current trials."""
    models = read_tree_models(spark, data_dir)
    return models.importances(models.cells(read_examples(spark, data_dir))).to_frame(
        spark
    )


def trial_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model accuracies pairwise, counting the trials only one classifies correctly."""
    models = read_tree_models(spark, data_dir)
    columns = models.probability_columns
    cells = models.with_probabilities(
        models.cells(read_examples(spark, data_dir)), few_rows=True
    )
    predictions = cells.withColumns(
        {column: binarize(column, 0.5) for column in columns.values()}
    )
    return compare_classifiers(
        split_cells_by_label(predictions), columns, weight="n_rows"
    )
