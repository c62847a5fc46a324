"""Predict repetitions from age, height, weight and gender with least-squares regression."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcast.functions.sqltext import all_finite
from rowcast.models.least_squares import linear_trainer
from rowcast.models.terms import LinearModels
from rowcast.models.tuning import cross_validate, fit_single_model, regression_report
from rowcast.operators.encoding import Codebook, Features, dense_vectors
from rowcast.operators.split import TRAIN, Split
from rowcast.operators.validation import (
    Check,
    first_failure_reason,
    build_rejection_report,
    filter_valid_rows,
    get_rejection_reasons,
)
from rowcast.reports import JobResult, Report, create_local_df
from rowcast.sources.csv_files import Source, read_input
from rowcast.sources.tables import read_table

TABLE = "gym_competitors"
FEATURES = Features(("age", "height", "weight", "gender"), categorical=("gender",))
FEATURE_CHECKS = (Check("no_feature", all_finite(*FEATURES.numeric)),)
CHECKS = (Check("no_label", all_finite("no_of_reps")), *FEATURE_CHECKS)
N_FOLDS = 5


def with_label(competitors: DataFrame) -> DataFrame:
    return competitors.withColumn("label", F.col("no_of_reps"))


def fit_repetitions(competitors: DataFrame) -> JobResult:
    """Fit the model on all valid rows and return in-sample predictions.

    Reports: input ``schema``, ``left_out`` row counts by reason, ``coefficients`` and ``metrics``.
    """
    labeled_df = with_label(competitors).withColumn(
        "part", first_failure_reason(CHECKS, F.lit(TRAIN))
    )
    trainer = linear_trainer(labeled_df, FEATURES, get_rejection_reasons(CHECKS))
    model = fit_single_model(trainer, [TRAIN])
    return JobResult(
        model.score(filter_valid_rows(labeled_df, CHECKS)).select(
            "competitor_id", "label", "prediction"
        ),
        {
            "schema": Report(
                "column_name string, data_type string", competitors.dtypes
            ),
            "left_out": build_rejection_report(CHECKS, trainer.row_counts()),
            "coefficients": model.coefficients(),
            "metrics": regression_report(trainer, model, {TRAIN: [TRAIN]}),
        },
        model,
    )


def predict_repetitions(competitors: DataFrame, models: LinearModels) -> DataFrame:
    """Predict repetitions with each model for every competitor with valid numeric features."""
    scored_df = models.score(
        filter_valid_rows(competitors, FEATURE_CHECKS), "prediction"
    )
    return scored_df.select("competitor_id", "model_name", "prediction")


def gym_repetition_regression(spark: SparkSession, source: Source) -> DataFrame:
    """Return each competitor's fitted repetitions from a data directory or CSV; log the reports."""
    return fit_repetitions(read_input(spark, source, TABLE)).logged()


def gym_ols_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the OLS coefficients for age (years), height (cm), weight (kg) and each gender."""
    return fit_repetitions(read_table(spark, data_dir, TABLE)).report("coefficients")


def gym_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid competitor's label and vector of numeric features and gender indicators."""
    labeled_df = _examples(spark, data_dir)
    vectors_df = dense_vectors(
        labeled_df, FEATURES, Codebook.learn(labeled_df, FEATURES.categorical)
    )
    return vectors_df.select("competitor_id", "label", "gender_code", "features")


def gym_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation and return the metrics for each held-out fold."""
    labeled_df = _examples(spark, data_dir).withColumn(
        "part", Split("competitor_id").fold(N_FOLDS)
    )
    metrics_by_fold = cross_validate(linear_trainer(labeled_df, FEATURES))
    rows = [
        (fold, metrics.n_rows, metrics.rmse, metrics.r2)
        for fold, metrics in metrics_by_fold.items()
    ]
    return create_local_df(
        spark, rows, "fold int, n_rows bigint, rmse double, r2 double"
    )


def _examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_label(filter_valid_rows(read_table(spark, data_dir, TABLE), CHECKS))
