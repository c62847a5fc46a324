"""Apply the saved usage and inactivity models to current snapshots, and monitor their quality."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowcast.functions.columns import binarize, sigmoid
from rowcast.models.terms import LinearModels
from rowcast.operators import metrics
from rowcast.operators.ordering import latest_per_key, top_k
from rowcast.operators.validation import filter_valid_rows
from rowcast.plans.countries import with_country_group
from rowcast.plans.linear_terms import read_linear_models
from rowcast.plans.subscribers.examples import (
    CHECKS,
    RECENCY_COLUMNS,
    TABLE,
    with_month_start,
    read_valid_snapshots,
    with_inactivity_label,
    with_usage_label,
    fill_null_counts,
)
from rowcast.sources.tables import read_table

N_MOST_AT_RISK = 20
THRESHOLD_PERCENTS = range(5, 100, 5)

_MODEL_KEY = ["model_name"]


def with_risk(snapshots: DataFrame, models: LinearModels) -> DataFrame:
    """Return one row per snapshot and model, with ``score``, ``probability`` and ``prediction``."""
    scored = models.score(snapshots, "score")
    return scored.withColumns(
        {"probability": sigmoid("score"), "prediction": binarize("score", 0)}
    )


def forecast_views(views: DataFrame, models: LinearModels) -> DataFrame:
    """Predict next month's views for every valid snapshot with each usage model."""
    scored = models.score(
        fill_null_counts(filter_valid_rows(views, CHECKS)), "prediction"
    )
    return scored.select("observation_id", "model_name", "prediction")


def rate_risks(views: DataFrame, models: LinearModels) -> DataFrame:
    """Score next month's inactivity risk for every valid snapshot with each model."""
    scored = with_risk(fill_null_counts(filter_valid_rows(views, CHECKS)), models)
    return scored.select(
        "observation_id", "model_name", "score", "probability", "prediction"
    )


def get_latest_snapshots(views: DataFrame) -> DataFrame:
    """Return each subscriber's latest snapshot, active or cancelled, with null counts filled."""
    return latest_per_key(
        fill_null_counts(views).drop("next_month_views"),
        ["subscriber_id"],
        RECENCY_COLUMNS,
    )


def usage_forecast_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum forecast and actual views by usage model, month and country group."""
    snapshots = with_month_start(
        with_usage_label(read_valid_snapshots(spark, data_dir))
    )
    enriched = with_country_group(
        snapshots, read_table(spark, data_dir, "country_groups")
    )
    return (
        read_linear_models(spark, data_dir, "usage")
        .score(enriched, "prediction")
        .groupBy("model_name", "month_start", "country_group")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("prediction").alias("forecast_views"),
            F.sum("label").alias("actual_views"),
        )
    )


def usage_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MSE, RMSE and R2 for each usage model, and rank the models by MSE."""
    snapshots = with_usage_label(read_valid_snapshots(spark, data_dir))
    scored = read_linear_models(spark, data_dir, "usage").score(snapshots, "prediction")
    # The unpartitioned window is safe because there is only one row per model.
    rank = F.row_number().over(Window.orderBy("mse", "model_name")).alias("model_rank")
    model_metrics = metrics.regression_metrics(scored, _MODEL_KEY)
    return model_metrics.select("model_name", "n_rows", "mse", "rmse", "r2", rank)


def subscriber_inactivity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid snapshot with each saved inactivity model."""
    models = read_linear_models(spark, data_dir, "inactivity")
    return rate_risks(read_table(spark, data_dir, TABLE), models)


def subscribers_most_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active subscribers at highest risk of inactivity per model and country group."""
    latest = filter_valid_rows(
        get_latest_snapshots(read_table(spark, data_dir, TABLE)), CHECKS
    )
    enriched = with_country_group(latest, read_table(spark, data_dir, "country_groups"))
    scored = read_linear_models(spark, data_dir, "inactivity").score(enriched, "score")
    group_by = ["model_name", "country_group"]
    order_by = [F.desc("score"), "subscriber_id"]
    return top_k(scored, group_by, order_by, N_MOST_AT_RISK, "risk_rank").select(
        *group_by, "risk_rank", "subscriber_id", sigmoid("score").alias("probability")
    )


def inactivity_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts for each inactivity model."""
    scored, _ = _score_valid_snapshots(spark, data_dir)
    return metrics.confusion_counts(scored, _MODEL_KEY)


def inactivity_rates_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute true positive rate, false positive rate and precision per model and label."""
    scored, models = _score_valid_snapshots(spark, data_dir)
    return metrics.rates_by_label(scored, _MODEL_KEY, models.name_table())


def inactivity_monthly_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's monthly accuracy, recall and precision, to show when to retrain it."""
    snapshots = with_month_start(
        with_inactivity_label(read_valid_snapshots(spark, data_dir))
    )
    scored = with_risk(snapshots, read_linear_models(spark, data_dir, "inactivity"))
    return metrics.classification_metrics(scored, ["model_name", "month_start"])


def inactivity_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall and accuracy at thresholds from 5% to 95%."""
    scored, models = _score_valid_snapshots(spark, data_dir)
    return metrics.threshold_sweep(
        scored, THRESHOLD_PERCENTS, _MODEL_KEY, models.name_table()
    )


def inactivity_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's threshold-independent metrics: exact ROC AUC and log loss."""
    scored, models = _score_valid_snapshots(spark, data_dir)
    return metrics.ranking_quality(scored, _MODEL_KEY, models.name_table())


def _score_valid_snapshots(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, LinearModels]:
    models = read_linear_models(spark, data_dir, "inactivity")
    return (
        with_risk(with_inactivity_label(read_valid_snapshots(spark, data_dir)), models),
        models,
    )
