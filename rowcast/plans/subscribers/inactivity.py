"""Predict which active subscriptions will have no views next month, using logistic regression."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcast.functions.columns import binarize, sigmoid
from rowcast.models.fitted import Penalty
from rowcast.models.logistic import logistic_trainer
from rowcast.models.tuning import (
    classification_reports,
    fit_single_model,
    grid_search,
    grid_search_per_metric,
)
from rowcast.operators.split import TRAIN, Split
from rowcast.operators.validation import (
    first_failure_reason,
    build_rejection_report,
    filter_valid_rows,
    get_rejection_reasons,
)
from rowcast.plans.subscribers.examples import (
    CHECKS,
    FEATURES,
    GRID,
    TABLE,
    TUNING_SPLIT,
    VALIDATION_SPLIT,
    read_valid_snapshots,
    with_inactivity_label,
)
from rowcast.reports import JobResult, create_local_df
from rowcast.sources.csv_files import Source, read_input
from rowcast.sources.tables import read_table

METRICS = ("accuracy", "r2", "auc")


def fit_inactivity(
    views: DataFrame,
    split: Split = TUNING_SPLIT,
    grid: Sequence[Penalty] = GRID,
    metric: str = "accuracy",
) -> JobResult:
    """Tune the classifier for ``metric`` on the training split, then score train and holdout rows.

    Reports: ``left_out`` (rejected rows by reason), ``candidates``, ``best_settings``,
    ``coefficients``, ``metrics`` (accuracy, recall and precision per split), ``holdout_counts``
    and ``holdout_rates``.
    """
    labelled_df = with_inactivity_label(views)
    checks = (*CHECKS, split.has_key)
    split_df = labelled_df.withColumn(
        "part", first_failure_reason(checks, split.part())
    )
    with logistic_trainer(split_df, FEATURES, get_rejection_reasons(checks)) as trainer:
        search = grid_search(trainer, grid, metric)
        reports = {
            "left_out": build_rejection_report(checks, trainer.row_counts()),
            **search.reports(),
            **classification_reports(trainer, search.model),
        }
    predictions = (
        search.model.score(filter_valid_rows(labelled_df, checks), "score")
        .withColumn("probability", sigmoid("score"))
        .select(
            "observation_id",
            split.side().alias("split_name"),
            "label",
            "probability",
            binarize("probability", 0.5).alias("prediction"),
            *search.settings(),
        )
    )
    return JobResult(predictions, reports, search.model)


def subscriber_inactivity_classifier(
    spark: SparkSession, source: Source, metric: str = "accuracy"
) -> DataFrame:
    """Fit the classifier on a data directory or CSVs, log the reports and score valid snapshots."""
    return fit_inactivity(read_input(spark, source, TABLE), metric=metric).logged()


def inactivity_fit_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tuned classifier's accuracy, recall and precision on the train and holdout splits."""
    return fit_inactivity(read_table(spark, data_dir, TABLE)).report("metrics")


def search_inactivity_penalties(
    views: DataFrame, metric: str = "accuracy"
) -> JobResult:
    """Evaluate each penalty on a validation split and refit the best model on all valid rows.

    Reports: ``best_settings`` and the best model's ``coefficients``.
    """
    with logistic_trainer(_prepare_validation_split(views), FEATURES) as trainer:
        return grid_search(trainer, GRID, metric).result(views.sparkSession)


def compare_tuning_metrics(
    views: DataFrame, metrics: Sequence[str] = METRICS
) -> JobResult:
    """Return the best penalty and its score for each metric, using the same validation split.

    Reports, per metric: ``<metric>_candidates``, and ``<metric>_coefficients`` for the best model
    refitted on all valid rows. The result is empty unless both splits contain both classes.
    """
    split_df = _prepare_validation_split(views)
    best_settings_rows = []
    reports = {}
    if split_df.select("part", "label").distinct().count() == 4:
        with logistic_trainer(split_df, FEATURES) as trainer:
            for search in grid_search_per_metric(trainer, GRID, metrics):
                metric_reports = search.reports()
                best_settings_rows.append(
                    (search.metric, *metric_reports.pop("best_settings").rows[0])
                )
                reports |= {
                    f"{search.metric}_{name}": report
                    for name, report in metric_reports.items()
                }
    schema = "metric string, reg_param double, elastic_net_param double, validation_score double"
    return JobResult(
        create_local_df(views.sparkSession, best_settings_rows, schema), reports
    )


def inactivity_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each penalty's validation accuracy and log the best model, refitted on all valid rows."""
    return search_inactivity_penalties(read_table(spark, data_dir, TABLE)).logged()


def inactivity_tuning_by_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best penalty for each of accuracy, R2 and AUC, and log the refitted models."""
    return compare_tuning_metrics(read_table(spark, data_dir, TABLE)).logged()


def inactivity_logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inactivity model's log-odds coefficients. Empty unless both classes are present."""
    examples = with_inactivity_label(read_valid_snapshots(spark, data_dir)).withColumn(
        "part", F.lit(TRAIN)
    )
    with logistic_trainer(examples, FEATURES) as trainer:
        model = fit_single_model(
            trainer, [TRAIN], Penalty(reg_param=0.01, elastic_net_param=0.5)
        )
    terms = [] if model.objective is None else model.coefficients().rows
    coefficient_rows = [(*term, model.objective) for term in terms]
    return create_local_df(
        spark, coefficient_rows, "term string, coefficient double, objective double"
    )


def _prepare_validation_split(views: DataFrame) -> DataFrame:
    return with_inactivity_label(filter_valid_rows(views, CHECKS)).withColumn(
        "part", VALIDATION_SPLIT.part()
    )
