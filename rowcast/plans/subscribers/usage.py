"""Forecast next month's views with regularized linear models."""

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcast.models.fitted import Design, FittedModel, Penalty, load_model
from rowcast.models.least_squares import linear_trainer
from rowcast.models.tuning import (
    backtest,
    fit_single_model,
    grid_search,
    regression_report,
)
from rowcast.operators.encoding import Features
from rowcast.operators.ordering import preview
from rowcast.operators.split import HOLDOUT, TRAIN, Split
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
    NUMERIC_FEATURES,
    TABLE,
    TUNING_SPLIT,
    VALIDATION_SPLIT,
    with_month_start,
    read_valid_snapshots,
    with_usage_label,
)
from rowcast.reports import JobResult, Report, create_local_df
from rowcast.session import new_run_folder
from rowcast.sources.csv_files import Source, read_input
from rowcast.sources.tables import read_table

N_PREVIEW_ROWS = 50
FORECAST_FROM = date(2024, 7, 1)


def fit_usage(
    views: DataFrame, split: Split = TUNING_SPLIT, grid: Sequence[Penalty] = GRID
) -> JobResult:
    """Tune the usage model on the training set, then score the training and holdout sets.

    Reports: ``left_out`` (rejected row counts by reason), ``candidates``, ``best_settings``,
    ``coefficients``, ``metrics`` per split, and ``holdout_preview`` (labels and predictions for
    the first holdout rows by id).
    """
    labelled = with_usage_label(views)
    checks = (*CHECKS, split.has_key)
    split_df = labelled.withColumn("part", first_failure_reason(checks, split.part()))
    trainer = linear_trainer(split_df, FEATURES, get_rejection_reasons(checks))
    search = grid_search(trainer, grid, "r2")
    split_name = split.side().alias("split_name")
    forecasts = search.model.score(filter_valid_rows(labelled, checks)).select(
        "observation_id", split_name, "label", "prediction", *search.settings()
    )
    preview_df = _holdout_preview(forecasts)
    reports = {
        "left_out": build_rejection_report(checks, trainer.row_counts()),
        **search.reports(),
        "metrics": regression_report(trainer, search.model),
        "holdout_preview": Report(
            ", ".join(map(" ".join, preview_df.dtypes)), preview_df.collect()
        ),
    }
    return JobResult(forecasts, reports, search.model)


def subscriber_usage_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Forecast views for each valid snapshot in a data folder or CSV files, and log the reports."""
    return fit_usage(read_input(spark, source, TABLE)).logged()


def usage_holdout_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labels and the tuned model's predictions for the first 50 holdout snapshots by id."""
    return fit_usage(read_table(spark, data_dir, TABLE)).report("holdout_preview")


def usage_fit_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tuned usage model's MSE, RMSE and R2 on the training and holdout sets."""
    return fit_usage(read_table(spark, data_dir, TABLE)).report("metrics")


def search_usage_penalties(views: DataFrame) -> JobResult:
    """Evaluate each penalty on a validation split, and refit the best model on all valid rows.

    Reports: ``best_settings`` and the best model's ``coefficients``.
    """
    examples = with_usage_label(filter_valid_rows(views, CHECKS)).withColumn(
        "part", VALIDATION_SPLIT.part()
    )
    return grid_search(linear_trainer(examples, FEATURES), GRID, "r2").result(
        views.sparkSession
    )


def usage_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each penalty's validation R2. Refit the best model on all valid rows and log it."""
    return search_usage_penalties(read_table(spark, data_dir, TABLE)).logged()


def usage_elastic_net_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients for each penalty in the grid, to show which shrink or reach zero."""
    trainer = linear_trainer(
        _examples(spark, data_dir).withColumn("part", F.lit(TRAIN)), FEATURES
    )
    path_rows = [
        (*model.penalty, term, coefficient, model.objective)
        for model in trainer.fit(trainer.design([TRAIN]), [TRAIN], GRID)
        for term, coefficient in model.coefficients().rows
    ]
    fit_schema = "term string, coefficient double, objective double"
    return create_local_df(
        spark, path_rows, f"reg_param double, elastic_net_param double, {fit_schema}"
    )


def usage_model_save_and_reload(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = FORECAST_FROM,
) -> DataFrame:
    """Fit a ridge model on snapshots before ``cutoff``, save and reload it, and score the rest.

    Coefficients and category codes are written to ``output_dir``, which defaults to a new
    subfolder of the shared folder.
    """
    examples = _examples(spark, data_dir)
    is_train = F.col("observation_date") < cutoff
    trainer = linear_trainer(
        examples.filter(is_train).withColumn("part", F.lit(TRAIN)), FEATURES
    )
    model_dir = output_dir or new_run_folder(spark, "usage-model")
    fit_single_model(trainer, [TRAIN], Penalty(reg_param=0.1)).save(
        spark, model_dir, "usage"
    )
    forecasts = load_model(spark, model_dir).score(
        examples.filter(~is_train), "prediction"
    )
    return forecasts.select("observation_id", "label", "prediction")


def usage_monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a monthly expanding-window backtest, with last month's views as the naive baseline."""
    features = Features(NUMERIC_FEATURES)
    examples = with_month_start(_examples(spark, data_dir)).withColumn(
        "part", F.unix_date("month_start")
    )
    trainer = linear_trainer(examples, features)
    naive_weights = np.array(
        [float(column == "last_month_views") for column in NUMERIC_FEATURES]
    )
    naive_model = FittedModel(
        Design(features, {}), Penalty(), 0.0, naive_weights, objective=None
    )

    rows, n_train = [], 0
    for month, metrics in backtest(trainer).items():
        (baseline,) = trainer.evaluate([naive_model], [month])
        rows.append(
            (month, n_train, metrics.n_rows, metrics.rmse, metrics.r2, baseline.rmse)
        )
        n_train += metrics.n_rows
    metrics_schema = "rmse double, r2 double, naive_rmse double"
    metrics_df = create_local_df(
        spark, rows, f"month_start int, n_train bigint, n_test bigint, {metrics_schema}"
    )
    return metrics_df.withColumn("month_start", F.date_from_unix_date("month_start"))


def _examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_usage_label(read_valid_snapshots(spark, data_dir))


def _holdout_preview(forecasts: DataFrame) -> DataFrame:
    holdout = forecasts.filter(F.col("split_name") == HOLDOUT)
    predictions = holdout.select("observation_id", "label", "prediction")
    return preview(predictions, N_PREVIEW_ROWS, order=predictions.columns)
