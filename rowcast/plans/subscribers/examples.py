"""Prepare examples for the usage and inactivity models from monthly subscription snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcast.functions.columns import label_inactive, month_start, zero_if_null
from rowcast.functions.sqltext import all_finite
from rowcast.models.tuning import penalty_grid
from rowcast.operators.encoding import Codebook, Features, sparse_vectors
from rowcast.operators.split import Split
from rowcast.operators.validation import Check, filter_valid_rows
from rowcast.sources.tables import read_table

TABLE = "chapter_views"
CATEGORICAL_FEATURES = ("payment_method_type", "country", "rebill_period_in_months")
NUMERIC_FEATURES = ("first_sub", "age", "all_time_views", "last_month_views")
FEATURES = Features(
    (*CATEGORICAL_FEATURES, *NUMERIC_FEATURES), categorical=CATEGORICAL_FEATURES
)

# The source uses null to represent 0 in these columns.
ZERO_FILL_COLUMNS = (
    "first_sub",
    "all_time_views",
    "last_month_views",
    "next_month_views",
)
# Sort keys for a subscriber's snapshots; the maximum identifies the latest one.
RECENCY_COLUMNS = ("observation_date", "observation_id")

IS_ACTIVE = Check("not_active", "NOT is_cancelled")
CHECKS = (IS_ACTIVE, Check("no_feature", all_finite("age")))

# Regularization strengths to search for both models, each with ridge, elastic net and lasso penalties.
GRID = penalty_grid([0.01, 0.1, 0.3, 0.5, 0.7, 1.0])
TUNING_SPLIT = Split("observation_id", holdout=0.1, validation=0.1, portable=False)
VALIDATION_SPLIT = Split("observation_id", validation=0.1)


def fill_null_counts(views: DataFrame) -> DataFrame:
    """Replace null counts with 0. Snapshots used only for scoring may omit ``next_month_views``."""
    fill_columns = [column for column in ZERO_FILL_COLUMNS if column in views.columns]
    return views.withColumns({column: zero_if_null(column) for column in fill_columns})


def with_usage_label(views: DataFrame) -> DataFrame:
    """Replace null counts with 0 and add next month's views as ``label``."""
    return fill_null_counts(views).withColumn("label", F.col("next_month_views"))


def with_inactivity_label(views: DataFrame) -> DataFrame:
    """Replace null counts with 0 and add ``label``: 1 if there are no views next month, else 0."""
    return fill_null_counts(views).withColumn(
        "label", label_inactive("next_month_views")
    )


def with_month_start(views: DataFrame) -> DataFrame:
    """Drop rows with a null ``observation_date`` and add ``month_start``."""
    dated_df = views.filter("observation_date IS NOT NULL")
    return dated_df.withColumn("month_start", month_start("observation_date"))


def read_active_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the snapshots where ``is_cancelled`` is false, excluding nulls."""
    return filter_valid_rows(read_table(spark, data_dir, TABLE), [IS_ACTIVE])


def read_valid_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the active snapshots that have all required features."""
    return filter_valid_rows(read_table(spark, data_dir, TABLE), CHECKS)


def subscriber_labelled_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active snapshots with zero-filled counts and the usage and inactivity labels."""
    return fill_null_counts(read_active_snapshots(spark, data_dir)).select(
        "observation_id",
        *FEATURES.columns,
        F.col("next_month_views").alias("views_label"),
        label_inactive("next_month_views").alias("inactive_label"),
    )


def subscriber_one_hot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active snapshot's three category codes and non-zero one-hot indices."""
    active_df = read_active_snapshots(spark, data_dir)
    codebook = Codebook.learn(active_df, CATEGORICAL_FEATURES)
    return sparse_vectors(
        active_df, Features(CATEGORICAL_FEATURES, CATEGORICAL_FEATURES), codebook
    ).selectExpr(
        "observation_id",
        "payment_method_type_code AS payment_code",
        "country_code",
        "rebill_period_in_months_code AS rebill_code",
        "n_slots",
        "slots AS hot_slots",
    )
