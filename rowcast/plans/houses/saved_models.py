"""Score current sales with the saved price models and analyse the prediction errors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcast.functions.sqltext import all_finite, array_of, literal
from rowcast.models.terms import LinearModels
from rowcast.operators.metrics import regression_metrics
from rowcast.operators.ordering import top_k_distinct
from rowcast.operators.profile import approx_quantiles
from rowcast.plans.houses.examples import (
    FEATURES,
    TABLE,
    read_examples,
    with_above_ground_ratio,
)
from rowcast.plans.linear_terms import read_linear_models
from rowcast.sources.tables import read_table

N_LARGEST_ERRORS = 50
ERROR_PERCENTILES = (50, 90, 99)
ERROR_RANK_TOLERANCE = 0.005


def value_sales(
    sales: DataFrame, models: LinearModels, keep: Sequence[str] = ("sale_id",)
) -> DataFrame:
    """Return the ``keep`` columns and predicted price per sale and model. ``price`` is optional.

    If any numeric feature is missing, all models predict null so their results stay comparable.
    """
    features_df = with_above_ground_ratio(sales).withColumn(
        "complete", F.expr(all_finite(*FEATURES.numeric))
    )
    scored_df = models.score(features_df, "prediction")
    return scored_df.selectExpr(
        *keep, "model_name", "if(complete, prediction, NULL) prediction"
    )


def house_price_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all sales with each saved price model, returning null if a numeric feature is missing."""
    return value_sales(
        read_table(spark, data_dir, TABLE), _read_price_models(spark, data_dir)
    )


def house_largest_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's largest absolute errors, to review for bad records or underpriced sales."""
    errors = (
        _read_price_models(spark, data_dir)
        .score(read_examples(spark, data_dir), "prediction")
        .selectExpr(
            "model_name",
            "sale_id",
            "price",
            "prediction",
            "abs(price - prediction) miss",
        )
    )
    largest_errors = top_k_distinct(
        errors,
        ["model_name"],
        score="miss",
        key="sale_id",
        k=N_LARGEST_ERRORS,
        rank="error_rank",
    )
    return largest_errors.selectExpr(
        "model_name",
        "error_rank",
        "sale_id",
        "price",
        "prediction",
        "price - prediction residual",
    )


def house_errors_by_zipcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's bias, RMSE and R2 per zipcode, and whether it has a term for that zipcode."""
    models = _read_price_models(spark, data_dir)
    sales = read_examples(spark, data_dir).filter("zipcode IS NOT NULL")
    return (
        regression_metrics(models.score(sales, "prediction"), ["model_name", "zipcode"])
        .withColumn("category", F.col("zipcode").cast("string"))
        .join(models.category_weights("zipcode"), ["model_name", "category"], "left")
        .withColumn("is_known", F.col("weight").isNotNull())
        .select("model_name", "zipcode", "n_rows", "bias", "rmse", "r2", "is_known")
    )


def approx_price_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate absolute error quantiles per model and grade.

    Unlike RMSE, quantiles distinguish typical errors from tail errors.
    """
    sales = read_examples(spark, data_dir).filter("grade IS NOT NULL")
    errors = (
        _read_price_models(spark, data_dir)
        .score(sales, "prediction")
        .selectExpr("model_name", "grade", "abs(price - prediction) AS miss")
    )
    probabilities = [percentile / 100 for percentile in ERROR_PERCENTILES]
    group_columns = ["model_name", "grade"]
    return approx_quantiles(
        errors, "miss", probabilities, ERROR_RANK_TOLERANCE, group_columns
    ).selectExpr(
        *group_columns,
        f"{array_of(map(literal, ERROR_PERCENTILES))}[position] AS quantile_pct",
        "n_values AS n_rows",
        "quantile AS abs_error",
    )


def _read_price_models(spark: SparkSession, data_dir: str) -> LinearModels:
    return read_linear_models(spark, data_dir, "price")
