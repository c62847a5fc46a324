"""Profile the subscription snapshots before modelling."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from rowcast.operators.correlation import target_correlations
from rowcast.operators.encoding import count_unseen_by_period
from rowcast.operators.profile import describe
from rowcast.operators.split import compute_split_balance
from rowcast.plans.subscribers.examples import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    TABLE,
    TUNING_SPLIT,
    with_month_start,
    read_active_snapshots,
    with_inactivity_label,
)
from rowcast.sources.tables import read_table


def subscriber_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min and max per numeric and string column, over all snapshots."""
    return describe(read_table(spark, data_dir, TABLE))


def subscriber_target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate numeric columns with next month's views, both zero-filling and dropping nulls."""
    columns = ["rebill_period_in_months", *NUMERIC_FEATURES, "next_month_views"]
    correlations = target_correlations(
        read_active_snapshots(spark, data_dir), "next_month_views", columns
    )
    return correlations.drop("n_rows")


def subscriber_unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active snapshots with previously unseen categories per month, to measure category drift."""
    return count_unseen_by_period(
        with_month_start(read_active_snapshots(spark, data_dir)),
        "month_start",
        CATEGORICAL_FEATURES,
    )


def subscriber_split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts, label means and subscriber counts for the fit, validation and holdout splits.

    The split is by snapshot, so a subscriber can appear in several splits. ``n_also_in_fit``
    measures the subscriber overlap with the fit split.
    """
    split = replace(TUNING_SPLIT, portable=True)
    labelled_df = with_inactivity_label(read_active_snapshots(spark, data_dir))
    balance = compute_split_balance(
        labelled_df, split, "subscriber_id", ["next_month_views", "label"]
    )
    return balance.toDF(
        "split_name",
        "n_rows",
        "mean_views",
        "inactive_share",
        "n_subscribers",
        "n_also_in_fit",
    )
